"""Operators on the ratings table.

A rating row is ``user_id, movie_id, rating, ts, received_at``.  A *valid*
rating has a star from 1 to 5; NULL and out-of-range stars are ignored by
every statistic.  Repeated rows count every time unless an operator says
otherwise.  All aggregates here are hash aggregates with a map-side partial
step, so a hot movie or user is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts", "received_at"]


def is_valid_star(rating: Column | None = None) -> Column:
    """True for a star from 1 to 5 (default column ``rating``)."""
    return (F.col("rating") if rating is None else rating).between(1, 5)


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows whose star is 1 to 5."""
    return ratings.where(is_valid_star())


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """``movie_id, n, avg_rating`` over valid ratings, ids without a movie included."""
    return (valid_ratings(ratings).groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating")))


def movie_rating_totals(ratings: DataFrame) -> DataFrame:
    """``movie_id, n, total``: count and star sum, the mergeable form of the mean."""
    return (valid_ratings(ratings).groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")))


def global_mean(ratings: DataFrame) -> DataFrame:
    """One row ``mu``: the mean valid star, NULL when there is none."""
    return valid_ratings(ratings).agg(F.avg("rating").cast("double").alias("mu"))


def star_histogram(ratings: DataFrame) -> DataFrame:
    """``movie_id, star, n``: how often each movie got each star."""
    return (valid_ratings(ratings).groupBy("movie_id", F.col("rating").alias("star"))
            .agg(F.count(F.lit(1)).alias("n")))


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """``user_id, n, avg_rating, n_movies, first_ts, last_ts`` per rater."""
    return (valid_ratings(ratings).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg("rating").alias("avg_rating"),
                 F.count_distinct("movie_id").alias("n_movies"),
                 F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts")))


def utc_date(epoch_seconds: Column) -> Column:
    """The UTC calendar date of epoch seconds, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_seconds / F.lit(86400)).cast("int"))


def utc_date_of(timestamp: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(timestamp) / F.lit(86_400_000_000)).cast("int"))


def month_of(ts: Column) -> Column:
    """First day of the UTC calendar month of epoch seconds, NULL for NULL."""
    return F.trunc(utc_date(ts), "month")


def monthly_activity(ratings: DataFrame) -> DataFrame:
    """``month, n, n_users, avg_rating`` per calendar month of rating time."""
    return (valid_ratings(ratings).where(F.col("ts").isNotNull())
            .groupBy(month_of(F.col("ts")).alias("month"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_distinct("user_id").alias("n_users"),
                 F.avg("rating").alias("avg_rating")))


def quarter_of(ts: Column) -> Column:
    """First day of the UTC calendar quarter of epoch seconds, NULL for NULL."""
    return F.trunc(utc_date(ts), "quarter")


def movie_rating_trend(ratings: DataFrame) -> DataFrame:
    """``movie_id, quarter, n, avg_rating``: valid ratings with a ``ts`` per movie
    and calendar quarter of rating time, to follow how a movie's reception drifts."""
    return (valid_ratings(ratings).where(F.col("ts").isNotNull())
            .groupBy("movie_id", quarter_of(F.col("ts")).alias("quarter"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating")))


def most_active_users(ratings: DataFrame, k: int = 10) -> DataFrame:
    """``rank, user_id, n``: the k raters with the most valid ratings."""
    from reelstats.operators.rankings import top_k
    counts = valid_ratings(ratings).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, k, [F.desc("n"), F.asc("user_id")]).select("rank", "user_id", "n")


def re_rated_pairs(ratings: DataFrame) -> DataFrame:
    """Pairs rated with at least two different stars:
    ``user_id, movie_id, n_rows, min_rating, max_rating``."""
    return (valid_ratings(ratings).groupBy("user_id", "movie_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.min("rating").alias("min_rating"),
                 F.max("rating").alias("max_rating"))
            .where(F.col("min_rating") != F.col("max_rating")))


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """Valid ratings with exact repeated rows kept once (NULL equal to NULL)."""
    return valid_ratings(ratings).dropDuplicates(RATING_COLUMNS).select(*RATING_COLUMNS)


def with_month(ratings: DataFrame) -> DataFrame:
    """Adds ``month``, the first day of the UTC month of ``ts``."""
    return ratings.withColumn("month", month_of(F.col("ts")))


def recency_key() -> Column:
    """Orders events of one user and movie: greatest ts wins (NULL oldest),
    then greatest received_at, then greatest star."""
    return F.struct(F.col("ts").isNotNull().alias("has_ts"),
                    F.col("ts").alias("ts"), F.col("received_at").alias("received_at"),
                    F.col("rating").alias("rating"))


def latest_events(events: DataFrame) -> DataFrame:
    """``user_id, movie_id, rating, ts, received_at``: the latest valid event of each pair.

    The winner is a maximum, so the result does not depend on the order or
    batching of the events, and merging the same events again changes nothing.
    """
    return (valid_ratings(events).groupBy("user_id", "movie_id")
            .agg(F.max(recency_key()).alias("w"))
            .select("user_id", "movie_id", "w.rating", "w.ts", "w.received_at"))


def current_ratings(events: DataFrame) -> DataFrame:
    """``user_id, movie_id, rating, ts`` of each pair's latest valid event."""
    return latest_events(events).drop("received_at")
