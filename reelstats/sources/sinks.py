"""Writing results as delimited text lines.

Results are written as ``key<sep>value`` lines in part files, like any Spark
text output: no header, no quoting, one line per row, in any order.  The
output folder must not exist yet.  A key that is NULL or contains the
separator could not be read back as two fields, so writing it fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pair_lines(key: Column, value: Column, sep: str) -> Column:
    """``key<sep>value`` text, failing the job on a key that cannot be read back."""
    text = F.concat(key, F.lit(sep), value.cast("string"))
    unreadable = key.isNull() | value.isNull() | F.contains(key, F.lit(sep))
    message = F.concat(F.lit(f"cannot write as '{sep}'-separated pair: "),
                       F.coalesce(text, F.lit("NULL")))
    return F.when(unreadable, F.raise_error(message)).otherwise(text)


def write_pairs(df: DataFrame, path: str, key: str, value: str, sep: str) -> None:
    """Write ``key<sep>value`` lines to a new folder."""
    (df.select(pair_lines(F.col(key), F.col(value), sep).alias("value"))
     .write.mode("errorifexists").text(path))


def write_counts(df: DataFrame, path: str, key: str, value: str) -> None:
    """Write ``key,count`` lines, as word-count and key-total jobs produce."""
    write_pairs(df, path, key, value, ",")


def write_scores(df: DataFrame, path: str, title: str = "title", score: str = "score") -> None:
    """Write ``title::score`` lines; a double's text reads back to the same double."""
    write_pairs(df, path, title, score, "::")


def write_gender_lists(male: DataFrame, female: DataFrame, path: str) -> None:
    """Write two rankings as ``title::score`` lines to ``<path>/male`` and ``<path>/female``."""
    if path_exists(male.sparkSession, path):
        raise FileExistsError(f"output folder {path} already exists")
    write_scores(male, f"{path.rstrip('/')}/male")
    write_scores(female, f"{path.rstrip('/')}/female")


def path_exists(spark, path: str) -> bool:
    """True when a file or folder exists, on any Hadoop-supported file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)
