"""Sessions of rating events, as summaries that can be merged in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.operators.ratings import valid_ratings

PARTS = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("start_ts", T.LongType()),
                      T.StructField("end_ts", T.LongType()), T.StructField("n", T.LongType()),
                      T.StructField("movies", T.ArrayType(T.LongType()))])


def session_parts(events: DataFrame, gap: int) -> DataFrame:
    """``user_id, start_ts, end_ts, n, movies``: events within one stretch of ``gap`` seconds summed up.

    They surely belong to one session. The sums are combined inside each task before the shuffle.
    """
    stretch = F.floor(F.col("ts") / (gap + 1))
    return (valid_ratings(events).where(F.col("ts").isNotNull()).groupBy("user_id", stretch.alias("stretch"))
            .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count("*").alias("n"),
                 F.collect_set("movie_id").alias("movies")).drop("stretch"))


def merged_sessions(parts: DataFrame, gap: int) -> DataFrame:
    """Parts of sessions joined where at most ``gap`` seconds lie between them, with the same columns.

    Sessions are parts themselves, so later events can be merged into them: they may start a
    session, extend one or join two.
    """
    earlier = Window.partitionBy("user_id").orderBy("start_ts", "end_ts")
    reached = F.max("end_ts").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce((F.col("start_ts") - reached > gap).cast("int"), F.lit(1))
    return (parts.withColumn("begins", begins).withColumn("session", F.sum("begins").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("user_id", "session").agg(
                F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.sum("n").alias("n"),
                F.array_distinct(F.flatten(F.collect_list("movies"))).alias("movies")).drop("session"))
