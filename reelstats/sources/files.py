"""Reading folders of text files as numbered lines.

``read_text_files`` gives the same shape as a landed-lines table: ``path``,
``line_no`` (1-based within its file) and ``line``.  Large files are split
across tasks; line numbers are rebuilt from each split's start offset, so no
file ever has to pass through a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _text(encoding: str) -> Column:
    """The text of a line that Spark's text source read, whatever the files' encoding."""
    value = F.col("value")
    return value if encoding.upper() == "UTF-8" else F.decode(value.cast("binary"), encoding)


def read_text_files(spark: SparkSession, path: str, with_landed_at: bool = False,
                    encoding: str = "UTF-8") -> DataFrame:
    """Every line of every file below ``path`` with its file and line number.

    ``encoding`` is UTF-8 or another one in which a line feed is the single
    byte 10, such as ISO-8859-1.

    With ``with_landed_at`` the rows also carry ``landed_at``, the file's
    modification time, as landed-lines tables of rating files do.

    Files whose names start with ``_`` or ``.`` are skipped, as Spark does.
    Lines are split at ``\n``, ``\r\n`` or ``\r``, and Spark's text source
    drops a UTF-8 byte-order mark at the very start of a file; a landed-lines
    table written by another loader may keep it.
    """
    raw = (spark.read.format("text").option("recursiveFileLookup", "true").load(path)
           .select(_text(encoding).alias("value"),
                   F.col("_metadata.file_path").alias("path"),
                   F.col("_metadata.file_block_start").alias("block_start"),
                   F.col("_metadata.file_modification_time").alias("landed_at"),
                   F.monotonically_increasing_id().alias("row_id")))
    # Within one split, ids are consecutive in file order; splits of a file are
    # ordered by their start offset.  Per split: first id and line count.
    splits = raw.groupBy("path", "block_start").agg(
        F.min("row_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    # Lines before each split of the same file.  One row per split, so this
    # window is small even for very large inputs.
    before = Window.partitionBy("path").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = splits.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)))
    extra = ["landed_at"] if with_landed_at else []
    return (raw.join(splits.select("path", "block_start", "first_id", "offset"),
                     ["path", "block_start"])
            .select("path",
                    (F.col("offset") + F.col("row_id") - F.col("first_id") + 1)
                    .cast("int").alias("line_no"),
                    F.col("value").alias("line"), *extra))


def read_lines(spark: SparkSession, path: str, input_format: str = "text",
               encoding: str = "UTF-8", numbered: bool = True) -> DataFrame:
    """Lines from a folder of text files or a landed-lines table.

    ``input_format`` is ``'text'`` for raw files or ``'parquet'`` for a table
    that already holds ``path, line_no, line`` rows.  Numbering the lines of
    text files takes a second scan and a join; jobs that need no numbers turn
    ``numbered`` off and get NULL.
    """
    if input_format == "text" and not numbered:
        raw = spark.read.format("text").option("recursiveFileLookup", "true").load(path)
        return raw.select(F.col("_metadata.file_path").alias("path"),
                          F.lit(None).cast("int").alias("line_no"), _text(encoding).alias("line"))
    if input_format == "text":
        return read_text_files(spark, path, encoding=encoding)
    if input_format == "parquet":
        return spark.read.parquet(path)
    raise ValueError(f"unknown input format {input_format!r}")
