"""Join helpers with an explicit size check.

A side is broadcast only after it has been counted and found within a
bound; otherwise the join is left to the planner (a shuffle join, with
adaptive execution splitting skewed keys).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.session import scratch_path

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    It is computed once and written below the checkpoint folder, so that
    nothing stays cached on the executors after the join.
    """
    path = scratch_path(df.sparkSession, "join-side")
    df.write.parquet(path)
    written = df.sparkSession.read.schema(df.schema).parquet(path)
    return F.broadcast(written) if written.count() <= max_rows else written
