"""The history of every rating, kept up to date as events arrive in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelstats.operators import history
from reelstats.session import scratch_path
from reelstats.sources import tables, versioned

EVENTS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("movie_id", T.LongType()),
    T.StructField("ts", T.LongType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("rating", T.IntegerType()),
])

RATING_HISTORY_SQL = """
WITH winners AS (
    SELECT user_id, movie_id, ts, rating FROM ratings WHERE rating BETWEEN 1 AND 5
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id, ts ORDER BY received_at DESC, rating DESC) = 1),
begins AS (
    SELECT * FROM winners
    QUALIFY lag(rating) OVER (PARTITION BY user_id, movie_id ORDER BY ts NULLS FIRST) IS DISTINCT FROM rating)
SELECT user_id, movie_id, rating, ts AS valid_from,
       lead(ts) OVER (PARTITION BY user_id, movie_id ORDER BY ts NULLS FIRST) AS valid_to
FROM begins
"""

RATINGS_WITH_PAST_MEANS_SQL = """
SELECT user_id, movie_id, rating, ts, received_at,
       count(*) OVER movie AS movie_n, avg(rating) OVER movie AS movie_avg,
       count(*) OVER person AS user_n, avg(rating) OVER person AS user_avg
FROM ratings WHERE rating BETWEEN 1 AND 5 AND ts IS NOT NULL
WINDOW movie AS (PARTITION BY movie_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       person AS (PARTITION BY user_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def merge_rating_events(spark: SparkSession, events: DataFrame, table_root: str, version: int | None = None) -> int:
    """Take rating events into the history table; returns the new version.

    The table keeps one event for each user, movie and time, so that a late event can split a span
    whose repeated ratings would otherwise be lost. A caller that may repeat a merge after a stop
    names its ``version``.
    """
    if version is None:
        newest = versioned.newest_version(spark, f"{table_root}/changes")
        version = 0 if newest is None else newest + 1
    versioned.write_changes(history.winning_events(events), table_root, version, EVENTS_SCHEMA,
                            lambda rows: history.winning_events(rows.drop("v")))
    return version


def rating_history(spark: SparkSession, table_root: str) -> DataFrame:
    """``user_id, movie_id, rating, valid_from, valid_to``: when each star was in force."""
    events = versioned.read_changes(spark, table_root, EVENTS_SCHEMA).drop("v")
    return history.rating_spans(history.winning_events(events))


def run_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "rating-history")
    merge_rating_events(spark, tables.ratings(spark, data_dir), root)
    return rating_history(spark, root)


def ratings_with_past_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.with_past_means(tables.ratings(spark, data_dir))
