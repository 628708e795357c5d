"""Starting stream queries and reading their versioned outputs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.sources import versioned


def read_stream(spark: SparkSession, folder: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing in ``folder``, oldest file first."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_until_caught_up(stream: DataFrame, checkpoint: str, output_mode: str,
                        batch_writer: Callable[[DataFrame, int], None] | None = None,
                        sink_path: str | None = None) -> None:
    """Process everything available now, then stop; progress stays in ``checkpoint``.

    With ``batch_writer`` each micro-batch goes to that function with its
    batch id; otherwise rows are appended to the Parquet folder ``sink_path``
    (Spark's exactly-once file sink).
    """
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if batch_writer is not None:
        writer = writer.foreachBatch(batch_writer)
    else:
        writer = writer.format("parquet").option("path", sink_path)
    writer.start().awaitTermination()


def _latest(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each key, its row from the newest version."""
    values = [c for c in changes.columns if c not in keys and c != "v"]
    return (changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("v")).alias("row"))
            .select(*keys, *(F.col(f"row.{c}").alias(c) for c in values)))


def changelog_writer(root: str, keys: Sequence[str],
                     schema: T.StructType) -> Callable[[DataFrame, int], None]:
    """A micro-batch writer that stores each batch's changed rows as version ``batch_id``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        versioned.write_changes(batch, root, batch_id, schema, lambda rows: _latest(rows, keys))
    return write


def latest_by_key(spark: SparkSession, root: str, keys: Sequence[str],
                  schema: T.StructType) -> DataFrame:
    """Current rows of a changelog: for each key, its row from the newest batch."""
    return _latest(versioned.read_changes(spark, root, schema), keys)
