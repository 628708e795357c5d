"""Word reports over text lines and catalogue titles.

Each function takes ``(spark, data_dir)``; text comes from the
``text_lines`` table and titles from ``movies``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.operators import words
from reelstats.sources import tables


def text_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.tokens(tables.lines(spark, data_dir, "text_lines"))


def text_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.word_counts(tables.lines(spark, data_dir, "text_lines"), "line")


def document_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.document_word_counts(tables.lines(spark, data_dir, "text_lines"))


def title_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.title_word_count(tables.movies(spark, data_dir))


def title_word_count_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.title_word_count_by_genre(tables.movies(spark, data_dir))
