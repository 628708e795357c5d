"""Typed tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers return plain DataFrames, so column pruning and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("ts", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])

USERS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("occupation", T.IntegerType()),
    T.StructField("zip", T.StringType()),
])

MOVIES_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("raw_title", T.StringType()),
    T.StructField("raw_genres", T.StringType()),
])

# Landed text files: one row per line, as read.
LINES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

LANDED_LINES_SCHEMA = T.StructType(LINES_SCHEMA.fields + [
    T.StructField("landed_at", T.TimestampType()),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "users")


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed-lines table such as ``rating_lines`` or ``text_lines``."""
    return read_table(spark, data_dir, name)
