"""Operators on the movie catalogue: titles, years and genres."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reelstats.functions.titles import release_year, title_without_year


def clean_titles(movies: DataFrame) -> DataFrame:
    """``movie_id, title, year``: the stored title split into title and release year."""
    return movies.select("movie_id",
                         title_without_year(F.col("raw_title")).alias("title"),
                         release_year(F.col("raw_title")).alias("year"))


def genre_lists(movies: DataFrame) -> DataFrame:
    """``movie_id, genres``: distinct non-empty pieces of the pipe-separated list,
    exactly as written, in order of first appearance."""
    pieces = F.filter(F.split(F.col("raw_genres"), "[|]", -1), lambda g: g != "")
    return movies.select("movie_id", F.array_distinct(pieces).alias("genres"))


def explode_genres(movies: DataFrame) -> DataFrame:
    """``movie_id, genre``: one row per movie and genre; movies without genres give none."""
    return genre_lists(movies).select("movie_id", F.explode("genres").alias("genre"))


@F.pandas_udf(StringType())
def _composed(texts: pd.Series) -> pd.Series:
    """Unicode composed form (NFC), which Spark has no function for."""
    return texts.str.normalize("NFC")


def title_key(title: Column) -> Column:
    """A title in lower case, with composed accents and single blanks."""
    blanks = F.regexp_replace(_composed(F.lower(title)), r"[ \t\n\x0B\f\r]+", " ")
    return F.trim(blanks)


def duplicate_entries(movies: DataFrame) -> DataFrame:
    """``movie_id, main_id``: the lowest id among the entries of the same movie.

    Entries are the same movie if their title keys and years are equal, also if both lack a year.
    Entries without a title are never merged.
    """
    keyed = clean_titles(movies).select("movie_id", title_key(F.col("title")).alias("key"), "year")
    same = keyed.where("key != ''").groupBy("key", "year").agg(F.min("movie_id").alias("main_id"), F.count("*").alias("n"))
    several = same.where("n > 1").select(F.col("key").alias("same_key"), F.col("year").alias("same_year"), "main_id")
    return keyed.join(several, (F.col("key") == F.col("same_key")) & F.col("year").eqNullSafe(F.col("same_year")), "left").select(
        "movie_id", F.coalesce("main_id", "movie_id").alias("main_id"))
