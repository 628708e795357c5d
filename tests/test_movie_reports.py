"""Movie, genre, user and quality reports against their SQL statements."""

import pytest

from reelstats.plans import movie_reports, movie_reports_sql

from .conftest import assert_matches_sql, data_dir

REPORTS = [
    "movie_rating_stats", "movie_gender_stats", "top_rated_movies", "top_male_movies",
    "top_female_movies", "eligible_movie_scores", "top_rated_per_genre",
    "top_rated_movies_by_decade", "top_rated_by_age_band", "most_rated_movies",
    "most_active_users", "genre_gender_stats", "favourite_genres_by_gender",
    "favourite_genres_by_age_band", "favourite_genres_by_count",
    "favourite_genres_by_occupation", "gender_gap_by_genre",
    "genre_popularity", "user_favourite_genre", "global_mean_rating", "clean_movie_titles",
    "movie_genres_exploded", "ratings_by_release_year", "user_rating_stats",
    "movie_star_histogram", "monthly_rating_activity", "movie_rating_trend", "re_rated_pairs",
    "decode_user_demographics", "user_demographics_summary", "ratings_quality_report",
    "orphan_ratings", "clean_ratings", "upsert_current_ratings",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, name, folder):
    path = data_dir(folder)
    df = getattr(movie_reports, name)(spark, path)
    sql = getattr(movie_reports_sql, name.upper() + "_SQL")
    assert_matches_sql(df, sql, path)
