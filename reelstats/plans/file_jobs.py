"""File-to-file jobs: keyed totals, word counts, movie reports and model scores.

Inputs are folders of text files (``input_format='text'``) or landed-lines
tables (``input_format='parquet'``, rows ``path, line_no, line`` and, for
rating files, ``landed_at``).  ``encoding`` is that of text files.  Outputs are
text folders that must not exist yet.  Small ranked results are checkpointed to the session's checkpoint
folder, so the written lines and the returned rows come from one
computation.

The ``run_*`` functions run a job on the landed-lines tables of a data
folder, write into a fresh folder below the checkpoint folder and return
what was written, read back as typed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.operators import genres, prediction, rankings, words
from reelstats.session import materialize, scratch_path
from reelstats.sources import lines as parse
from reelstats.sources import readback, sinks, tables
from reelstats.sources.files import read_lines


_WORD_COUNTS = T.StructType([T.StructField("word", T.StringType()),
                             T.StructField("n", T.LongType())])


def _require_new(spark: SparkSession, path: str) -> None:
    if sinks.path_exists(spark, path):
        raise FileExistsError(f"output folder {path} already exists")


def key_totals_job(spark: SparkSession, input_path: str, output_path: str,
                   rejects_path: str | None = None, input_format: str = "text",
                   encoding: str = "UTF-8") -> None:
    """Total the counts of ``name,count`` lines per exact name; write ``name,total``.

    Malformed lines do not count; with ``rejects_path`` they are written
    there as Parquet rows ``path, line_no, line, reason``.
    """
    _require_new(spark, output_path)
    lines = read_lines(spark, input_path, input_format, encoding, numbered=False)
    sinks.write_counts(parse.key_totals(lines), output_path, "name", "total")
    if rejects_path:
        lines = read_lines(spark, input_path, input_format, encoding)
        parse.rejects(parse.parse_count_lines(lines)).write.mode("errorifexists").parquet(
            rejects_path)


def text_word_count_job(spark: SparkSession, input_path: str, output_path: str,
                        input_format: str = "text", encoding: str = "UTF-8") -> None:
    """Count the words of every line of every file; write ``word,count``."""
    _require_new(spark, output_path)
    lines = read_lines(spark, input_path, input_format, encoding, numbered=False)
    sinks.write_counts(words.word_counts(lines, "line"), output_path, "word", "n")


def _catalogue(spark: SparkSession, movies_path: str, input_format: str, encoding: str) -> DataFrame:
    return parse.movie_catalogue(read_lines(spark, movies_path, input_format, encoding))


def title_word_count_job(spark: SparkSession, input_path: str, output_path: str,
                         input_format: str = "text", encoding: str = "UTF-8") -> None:
    """Count the words of year-less movie titles, one catalogue row per id; write ``word,count``."""
    _require_new(spark, output_path)
    counts = words.title_word_count(_catalogue(spark, input_path, input_format, encoding))
    sinks.write_counts(counts, output_path, "word", "n")


def title_word_count_sql_job(spark: SparkSession, input_path: str, output_path: str,
                             input_format: str = "text", encoding: str = "UTF-8") -> None:
    """As ``title_word_count_job`` with the counting written as one SQL statement."""
    _require_new(spark, output_path)
    counts = words.title_word_count_sql(spark, _catalogue(spark, input_path, input_format, encoding))
    sinks.write_counts(counts, output_path, "word", "n")


def _movie_inputs(spark: SparkSession, ratings_path: str, users_path: str, movies_path: str,
                  input_format: str, encoding: str):
    rated = parse.parsed_ratings(read_lines(spark, ratings_path, input_format, encoding, numbered=False))
    users = parse.user_profiles(read_lines(spark, users_path, input_format, encoding))
    movies = _catalogue(spark, movies_path, input_format, encoding)
    return rated, users, movies


def read_lines_landed(spark: SparkSession, path: str, input_format: str,
                      encoding: str = "UTF-8") -> DataFrame:
    """Rating-file lines with ``landed_at`` (the file's modification time for text files)."""
    if input_format == "text":
        from reelstats.sources.files import read_text_files
        return read_text_files(spark, path, with_landed_at=True, encoding=encoding)
    return read_lines(spark, path, input_format, encoding)


def best_rated_movies_job(spark: SparkSession, ratings_path: str, users_path: str,
                          movies_path: str, output_path: str, k: int = 10, min_each: int = 10,
                          input_format: str = "text", encoding: str = "UTF-8") -> DataFrame:
    """The k best-rated movies with ``min_each`` ratings per gender, written as
    ``title::score`` lines; returns ``rank, movie_id, title, score``."""
    _require_new(spark, output_path)
    rated, users, movies = _movie_inputs(spark, ratings_path, users_path, movies_path,
                                         input_format, encoding)
    best = materialize(rankings.top_rated_movies(rated, users, movies, k, min_each))
    sinks.write_scores(best, output_path)
    return best


def gender_gap_movies_job(spark: SparkSession, ratings_path: str, users_path: str,
                          movies_path: str, output_path: str, k: int = 10, min_each: int = 10,
                          input_format: str = "text", encoding: str = "UTF-8") -> DataFrame:
    """The k movies men rate most above women, and vice versa, written to
    ``<output>/male`` and ``<output>/female``; returns ``list, rank, movie_id, title, score``."""
    _require_new(spark, output_path)
    rated, users, movies = _movie_inputs(spark, ratings_path, users_path, movies_path,
                                         input_format, encoding)
    # The eligible set is bounded by the catalogue; compute it once for both lists.
    eligible = materialize(rankings.eligible_movie_scores(rated, users, movies, min_each))
    lists = []
    for name, sign in (("male", 1.0), ("female", -1.0)):
        scored = eligible.withColumn("score", F.col("gap") * F.lit(sign))
        ranked = rankings.top_k(scored, k, [F.desc("score"), F.asc("movie_id")])
        lists.append(ranked.select(F.lit(name).alias("list"), "rank", "movie_id", "title",
                                   "score"))
    both = materialize(lists[0].unionByName(lists[1]))
    sinks.write_gender_lists(both.where(F.col("list") == "male"),
                             both.where(F.col("list") == "female"), output_path)
    return both


def favourite_genres_job(spark: SparkSession, ratings_path: str, users_path: str,
                         movies_path: str, input_format: str = "text", encoding: str = "UTF-8") -> DataFrame:
    """``gender, rank, genre, n, avg_rating`` from rating, user and movie files."""
    rated, users, movies = _movie_inputs(spark, ratings_path, users_path, movies_path,
                                         input_format, encoding)
    return genres.favourite_genres_by_gender(rated, users, movies)


def _parsed_split(spark: SparkSession, ratings_path: str, input_format: str, encoding: str,
                  numbered: bool = False):
    """Training and test rows of the valid rating lines, those of text files with numbers only if asked.

    Parsing takes a shuffle (earliest copy per path) and the models read the
    rows several times, so the split is materialised once in the checkpoint
    folder and every model reads that.
    """
    rated = parse.parsed_ratings(read_lines(spark, ratings_path, input_format, encoding, numbered))
    split = materialize(prediction.split_sides(rated))
    return prediction.train_rows(split), prediction.test_rows(split)


def rating_model_evaluation_job(spark: SparkSession, ratings_path: str,
                                input_format: str = "text", encoding: str = "UTF-8") -> DataFrame:
    """Split rating files 70/30 and score the three baselines: ``model, mse``."""
    train, test = _parsed_split(spark, ratings_path, input_format, encoding)
    models = prediction.baseline_models(train, prediction.mean_star(train))
    return prediction.compare_models(test, models)


def rating_prediction_job(spark: SparkSession, ratings_path: str,
                          input_format: str = "text", encoding: str = "UTF-8") -> DataFrame:
    """Predict every test rating from training ratings with the damped bias model:
    ``path, line_no, user_id, movie_id, rating, prediction``."""
    train, test = _parsed_split(spark, ratings_path, input_format, encoding, numbered=True)
    predicted = prediction.bias_model(train)(test)
    return predicted.select("path", "line_no", "user_id", "movie_id", "rating", "prediction")


def requested_predictions_job(spark: SparkSession, ratings_path: str, requests_path: str,
                              output_path: str, input_format: str = "text",
                              encoding: str = "UTF-8") -> None:
    """Predict the star of each requested user and movie, known or not, from all valid ratings
    of the rating files.

    Requests are CSV files with lines ``user,movie``.  Writes Parquet rows ``user_id,
    movie_id, prediction``, one for each request.
    """
    _require_new(spark, output_path)
    rated = materialize(parse.parsed_ratings(
        read_lines(spark, ratings_path, input_format, encoding, numbered=False)))
    requests = spark.read.schema("user_id int, movie_id int").option("mode", "FAILFAST").csv(requests_path)
    prediction.bias_model(rated)(requests).write.mode("errorifexists").parquet(output_path)


# Runners over the landed-lines tables of a data folder.

def _landed(data_dir: str, name: str) -> str:
    return tables.table_path(data_dir, name)


def run_key_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_path(spark, "key-totals")
    key_totals_job(spark, _landed(data_dir, "count_lines"), out,
                   rejects_path=out + "-rejects", input_format="parquet")
    return readback.read_results(spark, out, ",", readback.COUNTS_SCHEMA)


def run_text_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_path(spark, "text-word-count")
    text_word_count_job(spark, _landed(data_dir, "text_lines"), out, input_format="parquet")
    return readback.read_results(spark, out, ",", _WORD_COUNTS)


def run_title_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_path(spark, "title-word-count")
    title_word_count_job(spark, _landed(data_dir, "movie_lines"), out, input_format="parquet")
    return readback.read_results(spark, out, ",", _WORD_COUNTS)


def run_title_word_count_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_path(spark, "title-word-count-sql")
    title_word_count_sql_job(spark, _landed(data_dir, "movie_lines"), out,
                             input_format="parquet")
    return readback.read_results(spark, out, ",", _WORD_COUNTS)


def _movie_paths(data_dir: str):
    return (_landed(data_dir, "rating_lines"), _landed(data_dir, "user_lines"),
            _landed(data_dir, "movie_lines"))


def run_best_rated_movies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_path(spark, "best-rated")
    return best_rated_movies_job(spark, *_movie_paths(data_dir), out, input_format="parquet")


def run_gender_gap_movies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_path(spark, "gender-gap")
    return gender_gap_movies_job(spark, *_movie_paths(data_dir), out, input_format="parquet")


def run_favourite_genres_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return favourite_genres_job(spark, *_movie_paths(data_dir), input_format="parquet")


def run_rating_model_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_model_evaluation_job(spark, _landed(data_dir, "rating_lines"),
                                       input_format="parquet")


def run_rating_prediction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_prediction_job(spark, _landed(data_dir, "rating_lines"), input_format="parquet")


def result_folder_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals written by the keyed-totals job, read back from its result folder."""
    return run_key_totals_job(spark, data_dir)
