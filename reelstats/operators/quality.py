"""Data-quality checks of the ratings table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.joins import broadcast_if_small
from reelstats.operators.ratings import RATING_COLUMNS

LATE_AFTER_SECONDS = 86_400


def is_late(ts, received_at, seconds: int = LATE_AFTER_SECONDS):
    """received_at is more than ``seconds`` after ts (epoch seconds), exactly.

    Compares whole seconds and the microsecond remainder in integer
    arithmetic, so no precision is lost and nothing overflows.
    """
    micros = F.unix_micros(received_at)
    frac = F.pmod(micros, F.lit(1_000_000))
    whole = F.try_divide(micros - frac, F.lit(1_000_000)).cast("bigint")
    diff = F.try_subtract(whole, ts)
    return ts.isNotNull() & ((diff > seconds) | ((diff == seconds) & (frac > 0)))


def _orphan_counts(ratings: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Rating rows whose ``key`` is absent from ``dimension``: counted per key
    first (one row per key crosses the shuffle), then anti-joined."""
    per_key = ratings.groupBy(key).agg(F.count(F.lit(1)).alias("c"))
    return per_key.join(dimension.select(key), key, "left_anti").agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("n"))


def quality_report(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """``issue, n``: eight rows counting ratings rows with each issue.

    Row-local issues are one global aggregate; repeated rows need one
    exact distinct over the five columns; orphans are counted per id and
    anti-joined with the (much smaller) per-id counts, so only the distinct
    step shuffles data of the table's size.
    """
    r = F.col("rating")
    row_issues = ratings.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(r.isNull()).alias("null_rating"),
        F.count_if(r.isNotNull() & ~r.between(1, 5)).alias("rating_out_of_range"),
        F.count_if(F.col("ts").isNull()).alias("null_ts"),
        F.count_if(is_late(F.col("ts"), F.col("received_at"))).alias("late"),
    ).selectExpr("stack(5, 'rows', `rows`, 'null_rating', `null_rating`, "
                 "'rating_out_of_range', `rating_out_of_range`, 'null_ts', `null_ts`, "
                 "'late', `late`) AS (issue, n)")
    distinct_rows = ratings.select(*RATING_COLUMNS).distinct().agg(
        F.count(F.lit(1)).alias("d"))
    repeated = ratings.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("repeated_row").alias("issue"), (F.col("n") - distinct_rows.scalar()).alias("n"))
    orphan_movie = _orphan_counts(ratings, movies, "movie_id").select(
        F.lit("orphan_movie").alias("issue"), "n")
    orphan_user = _orphan_counts(ratings, users, "user_id").select(
        F.lit("orphan_user").alias("issue"), "n")
    report = row_issues.unionByName(repeated).unionByName(orphan_movie).unionByName(orphan_user)
    return report.select("issue", F.col("n").cast("bigint").alias("n"))


def orphan_ratings(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """Rating rows whose movie or user does not exist, with ``missing``:
    'movie', 'user' or 'both'.

    The sets of orphan ids are found from the distinct ids of the ratings
    and joined back; when a set is small enough it is broadcast, so the
    ratings are not shuffled at all.
    """
    orphan_movies = broadcast_if_small(
        ratings.select("movie_id").distinct().join(movies.select("movie_id"), "movie_id",
                                                   "left_anti")
        .withColumn("no_movie", F.lit(True)))
    orphan_users = broadcast_if_small(
        ratings.select("user_id").distinct().join(users.select("user_id"), "user_id",
                                                  "left_anti")
        .withColumn("no_user", F.lit(True)))
    rows = ratings.join(orphan_movies, "movie_id", "left").join(orphan_users, "user_id", "left")
    no_movie, no_user = F.col("no_movie").isNotNull(), F.col("no_user").isNotNull()
    missing = (F.when(no_movie & no_user, F.lit("both"))
               .when(no_movie, F.lit("movie")).when(no_user, F.lit("user")))
    return (rows.where(no_movie | no_user).withColumn("missing", missing)
            .select(*RATING_COLUMNS, "missing"))
