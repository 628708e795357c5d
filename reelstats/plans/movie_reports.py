"""Movie, user and genre reports over a data folder of typed tables.

Every function takes ``(spark, data_dir)`` and returns a lazy DataFrame;
the tables are ``ratings``, ``users`` and ``movies``.  The ``*_SQL``
constants state the same results in plain SQL over views of those names;
the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.operators import genres, quality, rankings
from reelstats.operators import movies as movie_ops
from reelstats.operators import ratings as rating_ops
from reelstats.operators import users as user_ops
from reelstats.sources import tables


def _tables(spark: SparkSession, data_dir: str):
    return (tables.ratings(spark, data_dir), tables.users(spark, data_dir),
            tables.movies(spark, data_dir))


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_ops.movie_rating_stats(tables.ratings(spark, data_dir))


def movie_gender_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    r, u, _ = _tables(spark, data_dir)
    return rankings.movie_gender_stats(r, u)


def top_rated_movies(spark: SparkSession, data_dir: str, k: int = 10,
                     min_each: int = 10) -> DataFrame:
    return rankings.top_rated_movies(*_tables(spark, data_dir), k=k, min_each=min_each)


def top_male_movies(spark: SparkSession, data_dir: str, k: int = 10,
                    min_each: int = 10) -> DataFrame:
    return rankings.top_gender_gap(*_tables(spark, data_dir), "M", k=k, min_each=min_each)


def top_female_movies(spark: SparkSession, data_dir: str, k: int = 10,
                      min_each: int = 10) -> DataFrame:
    return rankings.top_gender_gap(*_tables(spark, data_dir), "F", k=k, min_each=min_each)


def eligible_movie_scores(spark: SparkSession, data_dir: str, min_each: int = 10) -> DataFrame:
    return rankings.eligible_movie_scores(*_tables(spark, data_dir), min_each=min_each)


def top_rated_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.top_rated_per_genre(*_tables(spark, data_dir))


def top_rated_movies_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.top_rated_by_decade(*_tables(spark, data_dir))


def top_rated_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.top_rated_by_age_band(*_tables(spark, data_dir))


def most_rated_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return rankings.most_rated_movies(tables.ratings(spark, data_dir),
                                      tables.movies(spark, data_dir), k)


def most_active_users(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return rating_ops.most_active_users(tables.ratings(spark, data_dir), k)


def genre_gender_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.genre_gender_stats(*_tables(spark, data_dir))


def favourite_genres_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.favourite_genres_by_gender(*_tables(spark, data_dir))


def favourite_genres_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genres ranked within each gender by how many kept ratings they receive."""
    return genres.favourite_genres_by_gender(*_tables(spark, data_dir), by="n")


def favourite_genres_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.favourite_genres_by_age_band(*_tables(spark, data_dir))


def favourite_genres_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.favourite_genres_by_occupation(*_tables(spark, data_dir))


def gender_gap_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.gender_gap_by_genre(*_tables(spark, data_dir))


def genre_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.genre_popularity(tables.ratings(spark, data_dir), tables.movies(spark, data_dir))


def user_favourite_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.user_favourite_genre(tables.ratings(spark, data_dir),
                                       tables.movies(spark, data_dir))


def global_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_ops.global_mean(tables.ratings(spark, data_dir))


def clean_movie_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_ops.clean_titles(tables.movies(spark, data_dir))


def movie_genres_exploded(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_ops.explode_genres(tables.movies(spark, data_dir))


def ratings_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    from pyspark.sql import functions as F
    r, _, m = _tables(spark, data_dir)
    years = movie_ops.clean_titles(m).where(F.col("year").isNotNull()).select("movie_id", "year")
    per_movie = rating_ops.movie_rating_totals(r).join(years, "movie_id")
    return (per_movie.groupBy("year")
            .agg(F.count(F.lit(1)).alias("n_movies"), F.sum("n").alias("n"),
                 (F.sum("total") / F.sum("n")).alias("avg_rating")))


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_ops.user_rating_stats(tables.ratings(spark, data_dir))


def movie_star_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_ops.star_histogram(tables.ratings(spark, data_dir))


def monthly_rating_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_ops.monthly_activity(tables.ratings(spark, data_dir))


def movie_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_ops.movie_rating_trend(tables.ratings(spark, data_dir))


def re_rated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_ops.re_rated_pairs(tables.ratings(spark, data_dir))


def decode_user_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_ops.decode_demographics(tables.users(spark, data_dir))


def user_demographics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_ops.demographics_summary(tables.users(spark, data_dir))


def ratings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    r, u, m = _tables(spark, data_dir)
    return quality.quality_report(r, m, u)


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    r, u, m = _tables(spark, data_dir)
    return quality.orphan_ratings(r, m, u)


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_ops.clean_ratings(tables.ratings(spark, data_dir))


def upsert_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_ops.current_ratings(tables.ratings(spark, data_dir))


def duplicate_movie_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_ops.duplicate_entries(tables.movies(spark, data_dir))
