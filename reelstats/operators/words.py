"""Word counts and word occurrences of text.

Words are found by ``reelstats.functions.text.words``.  Counting explodes
the word arrays and aggregates with a map-side partial step, so frequent
words are combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.text import WORD_PATTERN, words
from reelstats.functions.titles import YEAR_SUFFIX, title_without_year


def word_counts(df: DataFrame, text: str, pattern: str = WORD_PATTERN) -> DataFrame:
    """``word, n``: occurrences of each word in a text column."""
    return (df.select(F.explode(words(F.col(text), pattern)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def tokens(lines: DataFrame, text: str = "line", pattern: str = WORD_PATTERN) -> DataFrame:
    """``path, line_no, pos, word``: one row per word occurrence, ``pos`` 1-based."""
    return lines.select("path", "line_no",
                        F.posexplode(words(F.col(text), pattern)).alias("pos", "word")
                        ).withColumn("pos", (F.col("pos") + 1).cast("int"))


def document_word_counts(lines: DataFrame, pattern: str = WORD_PATTERN) -> DataFrame:
    """``path, word, n``: word frequencies per file."""
    return (lines.select("path", F.explode(words(F.col("line"), pattern)).alias("word"))
            .groupBy("path", "word").agg(F.count(F.lit(1)).alias("n")))


def title_word_count(movies: DataFrame, pattern: str = WORD_PATTERN) -> DataFrame:
    """``word, n`` over catalogue titles with the release year removed."""
    titles = movies.select(title_without_year(F.col("raw_title")).alias("title"))
    return word_counts(titles, "title", pattern)


def title_word_count_by_genre(movies: DataFrame, pattern: str = WORD_PATTERN) -> DataFrame:
    """``genre, word, n``: title words counted under each genre of the movie."""
    from reelstats.operators.movies import explode_genres
    titled = movies.select("movie_id", words(title_without_year(F.col("raw_title")), pattern)
                           .alias("ws"))
    per_movie = titled.select("movie_id", F.explode("ws").alias("word"))
    return (per_movie.join(explode_genres(movies), "movie_id")
            .groupBy("genre", "word").agg(F.count(F.lit(1)).alias("n")))


# The title word count as one SQL statement over a bound catalogue.  The
# patterns are named parameters: with a DataFrame bound as {movies}, an
# inline {L} would be read as a format field.
TITLE_WORD_COUNT_STATEMENT = """
SELECT word, count(*) AS n
FROM (
  SELECT explode(regexp_extract_all(
           lower(regexp_replace(raw_title, :year_suffix, '')), :word_pattern, 0)) AS word
  FROM {movies}
)
GROUP BY word
"""


def title_word_count_sql(spark: SparkSession, movies: DataFrame,
                         pattern: str = WORD_PATTERN) -> DataFrame:
    """The same result as ``title_word_count``, written in Spark SQL."""
    return spark.sql(TITLE_WORD_COUNT_STATEMENT,
                     args={"year_suffix": YEAR_SUFFIX, "word_pattern": pattern},
                     movies=movies)
