"""Genre statistics and rankings.

Ratings are first reduced to sums and counts per movie (and audience
group); only those small rows are fanned out to the movie's genres.  A
rating therefore counts once for each genre of its movie without the
ratings table ever being exploded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.movies import explode_genres
from reelstats.operators.rankings import kept_ratings
from reelstats.operators.ratings import valid_ratings
from reelstats.operators.users import users_with_age_band, users_with_occupation


def _per_movie(rated: DataFrame, group: str | None) -> DataFrame:
    keys = ["movie_id"] + ([group] if group else [])
    return rated.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))


def _by_genre(per_movie: DataFrame, movies: DataFrame, group: str | None) -> DataFrame:
    keys = ([group] if group else []) + ["genre"]
    return (per_movie.join(explode_genres(movies), "movie_id")
            .groupBy(*keys)
            .agg(F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("avg_rating")))


def genre_stats_by(rated: DataFrame, movies: DataFrame, group: str | None) -> DataFrame:
    """``[group,] genre, n, avg_rating`` over ratings that carry ``group``."""
    return _by_genre(_per_movie(rated, group), movies, group)


def genre_gender_stats(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """``gender, genre, n, avg_rating`` over kept ratings of catalogue movies."""
    return genre_stats_by(kept_ratings(ratings, users), movies, "gender")


def rank_genres(stats: DataFrame, group: str, by: str = "avg_rating") -> DataFrame:
    """Adds ``rank``: genres ordered by ``by`` descending within ``group``, ties by genre."""
    w = Window.partitionBy(group).orderBy(F.desc(by), F.asc("genre"))
    return stats.withColumn("rank", F.row_number().over(w).cast("int"))


def favourite_genres_by_gender(ratings: DataFrame, users: DataFrame, movies: DataFrame,
                               by: str = "avg_rating") -> DataFrame:
    """``gender, rank, genre, n, avg_rating``."""
    ranked = rank_genres(genre_gender_stats(ratings, users, movies), "gender", by)
    return ranked.select("gender", "rank", "genre", "n", "avg_rating")


def favourite_genres_by_age_band(ratings: DataFrame, users: DataFrame,
                                 movies: DataFrame) -> DataFrame:
    """``age, rank, genre, n, avg_rating`` for users with a known age band."""
    rated = (valid_ratings(ratings).select("user_id", "movie_id", "rating")
             .join(users_with_age_band(users), "user_id"))
    ranked = rank_genres(genre_stats_by(rated, movies, "age"), "age")
    return ranked.select("age", "rank", "genre", "n", "avg_rating")


def favourite_genres_by_occupation(ratings: DataFrame, users: DataFrame,
                                   movies: DataFrame) -> DataFrame:
    """``occupation, rank, genre, n, avg_rating`` for users with a known occupation."""
    rated = (valid_ratings(ratings).select("user_id", "movie_id", "rating")
             .join(users_with_occupation(users), "user_id"))
    ranked = rank_genres(genre_stats_by(rated, movies, "occupation"), "occupation")
    return ranked.select("occupation", "rank", "genre", "n", "avg_rating")


def gender_gap_by_genre(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """``genre, n_male, n_female, avg_male, avg_female, gap`` for genres rated by both.

    One aggregation with conditional sums over the per-movie, per-gender
    totals, so the ratings are read and joined to users once.
    """
    per_movie = _per_movie(kept_ratings(ratings, users), "gender")
    male, female = F.col("gender") == "M", F.col("gender") == "F"

    def total(cond, col):
        return F.sum(F.when(cond, F.col(col)))

    stats = (per_movie.join(explode_genres(movies), "movie_id").groupBy("genre")
             .agg(total(male, "n").alias("n_male"), total(female, "n").alias("n_female"),
                  total(male, "total").alias("t_male"), total(female, "total").alias("t_female"))
             .where(F.col("n_male").isNotNull() & F.col("n_female").isNotNull()))
    avg_male = F.col("t_male") / F.col("n_male")
    avg_female = F.col("t_female") / F.col("n_female")
    return stats.select("genre", "n_male", "n_female", avg_male.alias("avg_male"),
                        avg_female.alias("avg_female"), (avg_male - avg_female).alias("gap"))


def genre_popularity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``genre, n, n_movies, avg_rating``; users are not consulted."""
    per_movie = _per_movie(valid_ratings(ratings), None)
    return (per_movie.join(explode_genres(movies), "movie_id")
            .groupBy("genre")
            .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_movies"),
                 (F.sum("total") / F.sum("n")).alias("avg_rating")))


def user_favourite_genre(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``user_id, genre, n, avg_rating``: the genre each rater rates most often.

    Ties go to the greater mean, then to the first genre in binary order.
    The choice is a minimum over a struct key, so it is an aggregate rather
    than a sort.
    """
    per_pair = _per_movie(valid_ratings(ratings).select("user_id", "movie_id", "rating"), "user_id")
    per_genre = (per_pair.join(explode_genres(movies), "movie_id")
                 .groupBy("user_id", "genre")
                 .agg(F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("avg_rating")))
    best = F.min(F.struct((-F.col("n")).alias("neg_n"), (-F.col("avg_rating")).alias("neg_avg"),
                          F.col("genre").alias("genre"), F.col("n").alias("n"),
                          F.col("avg_rating").alias("avg_rating")))
    return (per_genre.groupBy("user_id").agg(best.alias("b"))
            .select("user_id", "b.genre", "b.n", "b.avg_rating"))
