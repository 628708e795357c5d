"""Approximate reports over a data folder: distinct raters, quantiles, top words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.text import words
from reelstats.operators import approx
from reelstats.sources import tables


def approx_distinct_raters_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_raters_per_movie(tables.ratings(spark, data_dir))


def approx_distinct_raters_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_raters_per_genre(tables.ratings(spark, data_dir),
                                                   tables.movies(spark, data_dir))


def approx_rating_quantiles_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_rating_quantiles(tables.ratings(spark, data_dir))


def approx_top_text_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    lines = tables.lines(spark, data_dir, "text_lines")
    return approx.approx_top_words(lines.select(F.explode(words(F.col("line"))).alias("word")), k)
