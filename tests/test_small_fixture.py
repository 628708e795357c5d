"""Exact results on a small hand-made catalogue: ties, a remake, a movie on the
threshold, an unrated movie and a rated id without a movie (all made up)."""

import pytest

from reelstats.operators import genres, rankings, ratings as rating_ops, words

MOVIES = [
    (1, "Quiet Harbour, The (1990)", "Drama|Romance"),
    (2, "Young Bone (Os jeune) (1985)", "Action"),
    (3, '"Café" 2001: The Years (2001)', "Comedy|Drama"),
    (4, "Quiet Harbour, The (1955)", "Drama"),
    (5, "Nobody's Film (1999)", "Children's"),
]
USERS = [(1, "M", 25, 12, "02139"), (2, "M", 35, 7, "55455"), (3, "M", 1, 10, "48067-1234"),
         (4, "F", 18, 4, "10001"), (5, "F", 56, 13, "94110")]
GRID = {1: [3, 4, 2, 5, 5], 2: [5, 5, 4, 2, 3], 3: [5, 5, None, 5, None],
        4: [2, 3, None, 2, 3], 9: [5, 5, None, 5, 5]}


@pytest.fixture(scope="module")
def frames(spark):
    ratings = [(u + 1, m, r, 1000 * m + u, None) for m, row in GRID.items()
               for u, r in enumerate(row) if r is not None]
    return (spark.createDataFrame(ratings, "user_id long, movie_id long, rating int, ts long, "
                                           "received_at timestamp"),
            spark.createDataFrame(USERS, "user_id long, gender string, age int, occupation int, "
                                         "zip string"),
            spark.createDataFrame(MOVIES, "movie_id long, raw_title string, raw_genres string"))


def _ranked(df):
    return [(r.rank, r.movie_id, round(r.score, 6)) for r in df.orderBy("rank").collect()]


def test_top_rated(frames):
    got = _ranked(rankings.top_rated_movies(*frames, k=3, min_each=2))
    assert got == [(1, 1, 3.8), (2, 2, 3.8), (3, 4, 2.5)]


def test_top_male_and_female(frames):
    assert _ranked(rankings.top_gender_gap(*frames, "M", k=3, min_each=2)) == [
        (1, 2, 2.166667), (2, 4, 0.0), (3, 1, -2.0)]
    assert _ranked(rankings.top_gender_gap(*frames, "F", k=3, min_each=2)) == [
        (1, 1, 2.0), (2, 4, 0.0), (3, 2, -2.166667)]


def test_titles_keep_inner_parentheses_and_articles(frames):
    got = {r.movie_id: r.title for r in rankings.eligible_movie_scores(*frames, min_each=2)
           .collect()}
    assert got == {1: "Quiet Harbour, The", 2: "Young Bone (Os jeune)", 4: "Quiet Harbour, The"}


def test_favourite_genres(frames):
    got = genres.favourite_genres_by_gender(*frames).orderBy("gender", "rank").collect()
    f = [(r.genre, round(r.avg_rating, 6)) for r in got if r.gender == "F"]
    m = [(r.genre, round(r.avg_rating, 6)) for r in got if r.gender == "M"]
    assert f == [("Comedy", 5.0), ("Romance", 5.0), ("Drama", 4.0), ("Action", 2.5)]
    assert m == [("Comedy", 5.0), ("Action", 4.666667), ("Drama", 3.428571), ("Romance", 3.0)]


def test_title_words(spark, frames):
    got = dict(words.title_word_count(frames[2]).collect())
    assert got == {"the": 3, "quiet": 2, "harbour": 2, "young": 1, "bone": 1, "os": 1,
                   "jeune": 1, "café": 1, "2001": 1, "years": 1, "nobody": 1, "s": 1,
                   "film": 1}
    assert dict(words.title_word_count_sql(spark, frames[2]).collect()) == got


def test_quality_counts_on_made_up_rows(spark):
    import datetime as dt
    from reelstats.operators.quality import orphan_ratings, quality_report
    base = dt.datetime(2001, 1, 1, tzinfo=dt.timezone.utc)
    t0 = int(base.timestamp())
    # Made-up rows: on-time, late by exactly a day (not late), a day and a
    # microsecond, NULL ts, NULL and out-of-range stars, a repeat, orphans.
    rows = [(1, 1, 5, t0, base),
            (1, 2, 4, t0, base + dt.timedelta(days=1)),
            (1, 3, 4, t0, base + dt.timedelta(days=1, microseconds=1)),
            (2, 1, 3, None, base),
            (2, 2, None, t0, base),
            (2, 3, 9, t0, base),
            (2, 3, 9, t0, base),
            (9, 1, 3, t0, base),
            (1, 9, 3, t0, base)]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating int, ts long, "
                                          "received_at timestamp")
    users = spark.createDataFrame([(1,), (2,)], "user_id long")
    movies = spark.createDataFrame([(1,), (2,), (3,)], "movie_id long")
    got = dict(quality_report(ratings, movies, users).collect())
    assert got == {"rows": 9, "null_rating": 1, "rating_out_of_range": 2, "null_ts": 1,
                   "repeated_row": 1, "orphan_movie": 1, "orphan_user": 1, "late": 1}
    missing = sorted((r.user_id, r.movie_id, r.missing)
                     for r in orphan_ratings(ratings, movies, users).collect())
    assert missing == [(1, 9, "movie"), (9, 1, "user")]


def test_gender_gap_scores_are_negatives(spark):
    from reelstats.plans import movie_reports
    from .conftest import data_dir
    path = data_dir("sf0.01")
    male = {r.movie_id: r.score for r in
            movie_reports.top_male_movies(spark, path, k=10_000).collect()}
    female = {r.movie_id: r.score for r in
              movie_reports.top_female_movies(spark, path, k=10_000).collect()}
    assert male and set(male) == set(female)
    assert all(male[m] == -female[m] for m in male)
