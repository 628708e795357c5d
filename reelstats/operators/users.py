"""Operators on user profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.dictionary import AGE_BANDS, GENDERS, OCCUPATIONS, decode


def gendered_users(users: DataFrame) -> DataFrame:
    """``user_id, gender`` of users whose gender is exactly 'M' or 'F'."""
    return users.where(F.col("gender").isin(*GENDERS)).select("user_id", "gender")


def users_with_age_band(users: DataFrame) -> DataFrame:
    """``user_id, age`` of users with a known age band code."""
    return users.where(F.col("age").isin(*AGE_BANDS)).select("user_id", "age")


def users_with_occupation(users: DataFrame) -> DataFrame:
    """``user_id, occupation`` of users with a known occupation code."""
    return users.where(F.col("occupation").isin(*OCCUPATIONS)).select("user_id", "occupation")


def decode_demographics(users: DataFrame) -> DataFrame:
    """Adds ``age_band`` and ``occupation_name`` labels; unknown codes give NULL."""
    return users.select("user_id", "gender", "age", "occupation",
                        decode(F.col("age"), AGE_BANDS).alias("age_band"),
                        decode(F.col("occupation"), OCCUPATIONS).alias("occupation_name"))


def demographics_summary(users: DataFrame) -> DataFrame:
    """``gender, age, occupation, n_users`` per combination as stored; NULL is a group."""
    return (users.groupBy("gender", "age", "occupation")
            .agg(F.count(F.lit(1)).alias("n_users")))
