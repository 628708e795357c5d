"""Reading a job's text result folder back as typed rows.

A result folder holds part files next to a ``_SUCCESS`` marker and hidden
``.crc`` checksum files.  Only data files are read: names starting with
``_`` or ``.`` are skipped by the file listing, and names ending in ``.crc``
are filtered on the file-name metadata column.  Every line must have exactly
the expected number of fields, or the read fails.

Spark's text reader takes a byte-order mark off the start of a file.  In a
result file the mark belongs to the first name.  All lines end in one line
feed, so a file that is three bytes longer than its lines has lost one.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.functions.integers import parse_integer


def _typed(text, dtype: T.DataType, line):
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        value = parse_integer(text, 32 if isinstance(dtype, T.IntegerType) else 64)
    else:
        value = text.try_cast(dtype)
    return F.when(value.isNull(), F.raise_error(
        F.concat(F.lit("bad field in result line: "), line))).otherwise(value)


def _with_lost_marks(raw: DataFrame) -> DataFrame:
    """The lines ``value``, with the byte-order marks that belong to the first line of a file."""
    lines = raw.select("value", "_metadata.file_path", "_metadata.file_size",
                       "_metadata.file_block_start").withColumn("row", F.monotonically_increasing_id())
    first = F.min(F.when(F.col("file_block_start") == 0, F.col("row"))).alias("row")
    shorter = (lines.groupBy("file_path", "file_size")
               .agg(first, F.sum(F.octet_length("value") + 1).alias("bytes"))
               .where("file_size = bytes + 3"))
    marked = [found.row for found in shorter.select("row").collect()]  # at most one per file
    if not marked:
        return raw.select("value")
    return lines.select(F.when(F.col("row").isin(marked), F.concat(F.lit("\ufeff"), "value"))
                        .otherwise(F.col("value")).alias("value"))


def read_results(spark: SparkSession, path: str, sep: str, schema: T.StructType) -> DataFrame:
    """Rows of a text result folder whose lines are ``sep``-separated fields."""
    raw = _with_lost_marks(
        spark.read.format("text").option("recursiveFileLookup", "true").option("lineSep", "\n").load(path)
        .where(~F.col("_metadata.file_name").endswith(".crc")))
    parts = F.split(F.col("value"), re.escape(sep), -1)
    n = len(schema.fields)
    checked = raw.select(F.col("value"), parts.alias("p")).select(
        F.col("value"),
        F.when(F.size("p") != n, F.raise_error(
            F.concat(F.lit(f"expected {n} '{sep}'-separated fields: "), F.col("value"))))
        .otherwise(F.col("p")).alias("p"))
    return checked.select(*(
        _typed(F.get(F.col("p"), i), f.dataType, F.col("value")).alias(f.name)
        for i, f in enumerate(schema.fields)))


COUNTS_SCHEMA = T.StructType([T.StructField("name", T.StringType()),
                              T.StructField("total", T.LongType())])

SCORES_SCHEMA = T.StructType([T.StructField("title", T.StringType()),
                              T.StructField("score", T.DoubleType())])
