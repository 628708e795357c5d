"""What was known or in force at a moment: rating spans and means of earlier ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.ratings import RATING_COLUMNS, valid_ratings

PAIR = ["user_id", "movie_id"]
DAY = 86_400
#: Share of all rows from which on a key is frequent; there are at most 1 / FREQUENT such keys.
FREQUENT = 0.002


def winning_events(events: DataFrame) -> DataFrame:
    """``user_id, movie_id, ts, received_at, rating``: the event that counts at each ``ts`` of a pair.

    It is the one received last, then the one with the greatest star. As it is a maximum, winners
    of batches can be merged in any order, and merging events again changes nothing.
    """
    return (valid_ratings(events).groupBy(*PAIR, "ts")
            .agg(F.max(F.struct("received_at", "rating")).alias("w"))
            .select(*PAIR, "ts", "w.received_at", "w.rating"))


def rating_spans(winners: DataFrame) -> DataFrame:
    """``user_id, movie_id, rating, valid_from, valid_to`` for each longest span with one star.

    The spans of a pair follow each other without gaps. ``valid_from`` is NULL for a span that begins
    with an event without time, which lies before all others; ``valid_to`` is NULL for the last.
    """
    pair = Window.partitionBy(*PAIR).orderBy(F.asc_nulls_first("ts"))
    begins = winners.withColumn("before", F.lag("rating").over(pair)).where("before IS NULL OR before != rating")
    return begins.select(*PAIR, "rating", F.col("ts").alias("valid_from"), F.lead("ts").over(pair).alias("valid_to"))


def _earlier(rows: DataFrame, ratings: DataFrame, key: str, name: str, frequent: list[int]) -> DataFrame:
    """Adds ``name_n`` and ``name_avg`` over the ``ratings`` of the same key with a lesser ``ts``.

    The rows of a key are summed in one task. Those of a ``frequent`` key are summed in two steps,
    over its days and within each day, and so spread over as many tasks as it has days.
    """
    count, total, is_frequent = F.count("*"), F.sum("rating"), F.col(key).isin(frequent)
    day = F.when(is_frequent, F.floor(F.col("ts") / DAY)).alias("day")
    days = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = ratings.where(is_frequent).groupBy(key, day).agg(count.alias("n"), total.alias("total")).select(
        key, "day", F.sum("n").over(days).alias("days_n"), F.sum("total").over(days).alias("days_total"))
    within = Window.partitionBy(key, "day").orderBy("ts").rangeBetween(Window.unboundedPreceding, -1)
    sum_of = lambda of_days, of_day: F.coalesce(of_days, F.lit(0)) + F.coalesce(of_day, F.lit(0))
    return (rows.select("*", day).join(before, [key, "day"], "left")
            .withColumns({"n": sum_of(F.col("days_n"), count.over(within)), "total": sum_of(F.col("days_total"), total.over(within))})
            .select(*rows.columns, F.col("n").alias(f"{name}_n"), F.try_divide(F.col("total"), F.col("n")).alias(f"{name}_avg")))


def with_past_means(ratings: DataFrame) -> DataFrame:
    """The valid ratings with a time and both ids, each with the number and mean of earlier stars:
    ``movie_n, movie_avg, user_n, user_avg``.

    Earlier rows have a lesser ``ts``; those of the same second are not earlier. Repeated rows count
    every time. The means are NULL where there is no earlier row.
    """
    rows = valid_ratings(ratings).dropna(subset=["ts", *PAIR]).select(*RATING_COLUMNS)
    movies, users = rows.freqItems(["movie_id", "user_id"], FREQUENT).first()
    return _earlier(_earlier(rows, rows, "movie_id", "movie", movies), rows, "user_id", "user", users)
