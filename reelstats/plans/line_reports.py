"""Reports over landed text lines: rejects, parsed profiles and catalogue.

Each function takes ``(spark, data_dir)``; the landed-lines tables are
``rating_lines``, ``user_lines``, ``movie_lines`` and ``count_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.sources import lines as parse
from reelstats.sources import tables


def rating_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = tables.lines(spark, data_dir, "rating_lines")
    return parse.rejects(parse.parse_rating_lines(parse.earliest_copies(landed)))


def count_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.rejects(parse.parse_count_lines(tables.lines(spark, data_dir, "count_lines")))


def user_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.rejects(parse.parse_user_lines(tables.lines(spark, data_dir, "user_lines")))


def movie_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.rejects(parse.parse_movie_lines(tables.lines(spark, data_dir, "movie_lines")))


def parsed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.parsed_ratings(tables.lines(spark, data_dir, "rating_lines"))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.user_profiles(tables.lines(spark, data_dir, "user_lines"))


def movie_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.movie_catalogue(tables.lines(spark, data_dir, "movie_lines"))
