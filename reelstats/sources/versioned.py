"""Versioned tables and commit ledgers on any Hadoop-compatible file system.

A versioned table is a folder of immutable versions ``v=<n>``.  A version
counts as committed once its ``_SUCCESS`` marker exists (written by Spark
when the write job commits), so readers never see a half-written version
and a writer that stops mid-way simply rewrites the same version on its
next run.  Jobs that also keep a ledger write the data version first and the
ledger entry last; the ledger decides what is committed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Number of changelog versions after which they are merged.
MERGE_EVERY = 16


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists."""
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def _started_versions(spark: SparkSession, root: str) -> list[int]:
    fs, hpath = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(hpath)]
    return sorted(int(name[2:]) for name in names if name.startswith("v="))


def _is_committed(spark: SparkSession, root: str, version: int) -> bool:
    return exists(spark, f"{version_path(root, version)}/_SUCCESS")


def committed_versions(spark: SparkSession, root: str, after: int = -1) -> list[int]:
    """Sorted numbers, greater than ``after``, of the committed versions below ``root``."""
    return [v for v in _started_versions(spark, root) if v > after and _is_committed(spark, root, v)]


def newest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """The greatest committed version, if given the greatest below ``before``."""
    started = reversed(_started_versions(spark, root))
    return next((v for v in started if (before is None or v < before)
                 and _is_committed(spark, root, v)), None)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version}"


def write_version(df: DataFrame, root: str, version: int, partition_by: list[str] | None = None):
    """Write (or rewrite, after a stop) one version; committed when the write succeeds."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version_path(root, version))


def read_version(spark: SparkSession, root: str, version: int,
                 schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(version_path(root, version))


def write_changes(df: DataFrame, root: str, version: int, schema: T.StructType,
                  merge: Callable[[DataFrame], DataFrame]) -> None:
    """Add a version of changed rows to a changelog.

    Every ``MERGE_EVERY``-th version also merges the changelog so far into one table, so that
    readers and the next merge open few versions however long the changelog gets.  ``merge``
    takes the rows with their version ``v`` and returns the current ones.  Versions up to the
    newest merged one are not read again.  Writing a version once more gives the same result.
    """
    write_version(df, f"{root}/changes", version)
    if (version + 1) % MERGE_EVERY == 0:
        current = merge(read_changes(df.sparkSession, root, schema, version))
        write_version(current.select(*schema.fieldNames()), f"{root}/merged", version)


def read_changes(spark: SparkSession, root: str, schema: T.StructType,
                 merging: int | None = None) -> DataFrame:
    """The newest merged table of a changelog and all changes since, with their version ``v``.

    While version ``merging`` is merged, its own merged table does not count.
    """
    merged = newest_version(spark, f"{root}/merged", merging)
    changes = committed_versions(spark, f"{root}/changes", -1 if merged is None else merged)
    rows = spark.createDataFrame([], schema).withColumn("v", F.lit(0))
    with_version = T.StructType(schema.fields + [T.StructField("v", T.IntegerType())])
    for folder, versions in (("merged", [] if merged is None else [merged]), ("changes", changes)):
        if versions:
            rows = rows.union(spark.read.schema(with_version).option("basePath", f"{root}/{folder}")
                              .parquet(*(version_path(f"{root}/{folder}", v) for v in versions)))
    return rows


def read_versions(spark: SparkSession, root: str, versions: list[int],
                  schema: T.StructType) -> DataFrame:
    """The union of several versions (for ledgers), empty with ``schema`` when none."""
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(version_path(root, v) for v in versions))
