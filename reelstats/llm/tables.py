"""Intermediate tables on shared storage, and documents read for a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.session import scratch_path

#: More rows or bytes of strings than this are joined by a shuffle instead of a broadcast.
MAX_BROADCAST_ROWS, MAX_BROADCAST_BYTES = 2_000_000, 64_000_000


def saved(df: DataFrame, name: str) -> DataFrame:
    """`df` written once as Parquet below the session's checkpoint folder and read back, so
    that later steps neither recompute it nor depend on the executors that computed it."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def few_or_many(table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """A saved table, marked for broadcast only if its rows and their strings are within the bounds."""
    wide = [name for name, kind in table.dtypes if not kind.endswith("int")]
    size = F.sum(F.octet_length(F.to_json(F.struct(*wide)))) if wide else F.lit(0)
    rows, size = table.agg(F.count("*"), F.coalesce(size, F.lit(0))).first()
    return F.broadcast(table) if rows <= max_rows and size <= MAX_BROADCAST_BYTES else table


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def without(docs: DataFrame, keys: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of `docs` whose key is not in the single column of `keys`."""
    return docs.join(few_or_many(saved(keys.distinct().toDF(key), "left-out")), key, "left_anti").select(*docs.columns)
