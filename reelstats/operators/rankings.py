"""Per-movie statistics by gender, eligibility and top-k rankings.

Plans stay shuffle-light: ratings are joined to the (much smaller) users
table, aggregated per movie with a partial map-side step, and only the
aggregated rows meet the catalogue.  Rankings use ``orderBy().limit()``
(``TakeOrderedAndProject``: each task keeps its own k best, no global sort)
or a per-group ``row_number`` whose limit Spark pushes below the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.movies import clean_titles, explode_genres
from reelstats.operators.ratings import valid_ratings
from reelstats.operators.users import gendered_users, users_with_age_band


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first k rows in ``order`` with ``rank`` 1..k (``row_number``)."""
    best = df.orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: Sequence[str], k: int,
                    order: Sequence[Column]) -> DataFrame:
    """The first k rows of each group in ``order``, with ``rank`` 1..k."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k))


def kept_ratings(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Valid ratings of users whose gender is exactly 'M' or 'F', with ``gender``."""
    return (valid_ratings(ratings).select("user_id", "movie_id", "rating")
            .join(gendered_users(users), "user_id"))


def movie_gender_stats(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Per movie, count and mean overall and per gender, in one aggregation.

    ``movie_id, n, avg_rating, n_male, n_female, avg_male, avg_female``; the
    pooled mean is sum over count, not a mean of the gender means.
    """
    kept = kept_ratings(ratings, users)
    male, female = F.col("gender") == "M", F.col("gender") == "F"
    return (kept.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("rating").alias("avg_rating"),
        F.count_if(male).alias("n_male"),
        F.count_if(female).alias("n_female"),
        F.avg(F.when(male, F.col("rating"))).alias("avg_male"),
        F.avg(F.when(female, F.col("rating"))).alias("avg_female")))


def eligible_movie_scores(ratings: DataFrame, users: DataFrame, movies: DataFrame,
                          min_each: int = 10) -> DataFrame:
    """Catalogue movies with at least ``min_each`` kept ratings from each gender.

    ``movie_id, title, n_male, n_female, score, gap``: ``score`` is the pooled
    mean and ``gap`` is ``avg_male - avg_female``.
    """
    stats = movie_gender_stats(ratings, users).where(
        (F.col("n_male") >= min_each) & (F.col("n_female") >= min_each))
    return (stats.join(clean_titles(movies).select("movie_id", "title"), "movie_id")
            .select("movie_id", "title", "n_male", "n_female",
                    F.col("avg_rating").alias("score"),
                    (F.col("avg_male") - F.col("avg_female")).alias("gap")))


def _ranked(scored: DataFrame, k: int) -> DataFrame:
    ranked = top_k(scored, k, [F.desc("score"), F.asc("movie_id")])
    return ranked.select("rank", "movie_id", "title", "score")


def top_rated_movies(ratings: DataFrame, users: DataFrame, movies: DataFrame,
                     k: int = 10, min_each: int = 10) -> DataFrame:
    """``rank, movie_id, title, score``: eligible movies with the highest pooled mean."""
    return _ranked(eligible_movie_scores(ratings, users, movies, min_each), k)


def top_gender_gap(ratings: DataFrame, users: DataFrame, movies: DataFrame,
                   gender: str, k: int = 10, min_each: int = 10) -> DataFrame:
    """Eligible movies that ``gender`` ('M' or 'F') rates most above the other.

    ``score`` is the difference of the gender means, signed towards
    ``gender``; zero and negative differences are kept.
    """
    sign = {"M": 1.0, "F": -1.0}[gender]
    scored = eligible_movie_scores(ratings, users, movies, min_each).withColumn(
        "score", F.col("gap") * F.lit(sign))
    return _ranked(scored, k)


def top_rated_per_genre(ratings: DataFrame, users: DataFrame, movies: DataFrame,
                        k: int = 10, min_each: int = 10) -> DataFrame:
    """``genre, rank, movie_id, title, score``: the k best eligible movies of each genre.

    Eligibility and score use all of a movie's kept ratings; the genre only
    decides in which lists the movie appears.
    """
    scored = eligible_movie_scores(ratings, users, movies, min_each).join(
        explode_genres(movies), "movie_id")
    ranked = top_k_per_group(scored, ["genre"], k, [F.desc("score"), F.asc("movie_id")])
    return ranked.select("genre", "rank", "movie_id", "title", "score")


def top_rated_by_decade(ratings: DataFrame, users: DataFrame, movies: DataFrame,
                        k: int = 10, min_each: int = 10) -> DataFrame:
    """``decade, rank, movie_id, title, score`` for movies with a release year."""
    years = clean_titles(movies).where(F.col("year").isNotNull()).select(
        "movie_id", (F.col("year") - F.col("year") % 10).alias("decade"))
    scored = eligible_movie_scores(ratings, users, movies, min_each).join(years, "movie_id")
    ranked = top_k_per_group(scored, ["decade"], k, [F.desc("score"), F.asc("movie_id")])
    return ranked.select("decade", "rank", "movie_id", "title", "score")


def top_rated_by_age_band(ratings: DataFrame, users: DataFrame, movies: DataFrame,
                          k: int = 10, min_n: int = 20) -> DataFrame:
    """``age, rank, movie_id, title, n, score``: per age band, the k movies that
    band rates highest among those with at least ``min_n`` of its ratings."""
    rated = (valid_ratings(ratings).select("user_id", "movie_id", "rating")
             .join(users_with_age_band(users), "user_id")
             .groupBy("age", "movie_id")
             .agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("score"))
             .where(F.col("n") >= min_n))
    scored = rated.join(clean_titles(movies).select("movie_id", "title"), "movie_id")
    ranked = top_k_per_group(scored, ["age"], k, [F.desc("score"), F.asc("movie_id")])
    return ranked.select("age", "rank", "movie_id", "title", "n", "score")


def most_rated_movies(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """``rank, movie_id, title, n``: catalogue movies with the most valid ratings."""
    counts = (valid_ratings(ratings).groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
              .join(clean_titles(movies).select("movie_id", "title"), "movie_id"))
    ranked = top_k(counts, k, [F.desc("n"), F.asc("movie_id")])
    return ranked.select("rank", "movie_id", "title", "n")
