"""Line parsing, word counts and file jobs against their SQL statements."""

import pytest

from reelstats.plans import file_jobs, line_reports, line_reports_sql, text_reports
from reelstats.plans import text_reports_sql

from .conftest import assert_matches_sql, data_dir

CASES = [
    (line_reports.rating_line_rejects, line_reports_sql.RATING_LINE_REJECTS_SQL),
    (line_reports.count_line_rejects, line_reports_sql.COUNT_LINE_REJECTS_SQL),
    (line_reports.user_line_rejects, line_reports_sql.USER_LINE_REJECTS_SQL),
    (line_reports.movie_line_rejects, line_reports_sql.MOVIE_LINE_REJECTS_SQL),
    (line_reports.parsed_ratings, line_reports_sql.PARSED_RATINGS_SQL),
    (line_reports.user_profiles, line_reports_sql.USER_PROFILES_SQL),
    (line_reports.movie_catalogue, line_reports_sql.MOVIE_CATALOGUE_SQL),
    (file_jobs.run_key_totals_job, line_reports_sql.KEY_TOTALS_SQL),
    (file_jobs.result_folder_readback, line_reports_sql.KEY_TOTALS_SQL),
    (file_jobs.run_title_word_count_job, line_reports_sql.TITLE_WORD_COUNT_FROM_FILES_SQL),
    (file_jobs.run_title_word_count_sql_job, line_reports_sql.TITLE_WORD_COUNT_FROM_FILES_SQL),
    (file_jobs.run_best_rated_movies_job, line_reports_sql.BEST_RATED_MOVIES_SQL),
    (file_jobs.run_gender_gap_movies_job, line_reports_sql.GENDER_GAP_MOVIES_SQL),
    (file_jobs.run_favourite_genres_job, line_reports_sql.FAVOURITE_GENRES_FROM_FILES_SQL),
    (file_jobs.run_rating_model_evaluation_job, line_reports_sql.RATING_MODEL_EVALUATION_SQL),
    (file_jobs.run_rating_prediction_job, line_reports_sql.RATING_PREDICTION_SQL),
    (file_jobs.run_text_word_count_job, text_reports_sql.TEXT_WORD_COUNT_SQL),
    (text_reports.text_word_count, text_reports_sql.TEXT_WORD_COUNT_SQL),
    (text_reports.text_tokens, text_reports_sql.TEXT_TOKENS_SQL),
    (text_reports.document_word_counts, text_reports_sql.DOCUMENT_WORD_COUNTS_SQL),
    (text_reports.title_word_count, text_reports_sql.TITLE_WORD_COUNT_SQL),
    (text_reports.title_word_count_by_genre, text_reports_sql.TITLE_WORD_COUNT_BY_GENRE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, query, sql, folder):
    path = data_dir(folder)
    assert_matches_sql(query(spark, path), sql, path)
