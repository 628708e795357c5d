"""Published expectations for the public 1M-rating movie dataset.

The dataset may not be redistributed, so it is not part of the test data.
Point ``RATINGS_1M_DIR`` at a folder holding its ``movies.dat``,
``users.dat`` and ``ratings.dat`` to run these tests; without it they are
skipped.  Jobs run from the ``::``-separated text files, with k = 10 and at
least 10 ratings from each gender.
"""

import os

import pytest

from reelstats.plans import file_jobs
from reelstats.sources import readback

SOURCE = os.environ.get("RATINGS_1M_DIR")
pytestmark = pytest.mark.skipif(not SOURCE, reason="RATINGS_1M_DIR is not set")

# Expected title word counts (year removed, lower-cased).
TITLE_WORDS = {"the": 1252, "young": 11, "bone": 3}
# Expected best-rated titles and their mean ratings.
BEST_RATED = {
    "Seven Samurai (The Magnificent Seven) (Shichinin no samurai)": 4.560509554140127,
    "Rear Window": 4.476190476190476,
}
# Expected top entries of the male and female preference lists.
MALE_FIRST = ("Good, The Bad and The Ugly, The", 0.7263506433630917)
FEMALE_FIRST = ("Love in the Afternoon", 1.1614906832298133)


def _paths():
    return (os.path.join(SOURCE, "ratings.dat"), os.path.join(SOURCE, "users.dat"),
            os.path.join(SOURCE, "movies.dat"))


def test_title_word_counts(spark, tmp_path):
    out = str(tmp_path / "words")
    file_jobs.title_word_count_job(spark, _paths()[2], out)
    got = dict(readback.read_results(spark, out, ",", readback.COUNTS_SCHEMA).collect())
    for word, n in TITLE_WORDS.items():
        assert got[word] == n
    assert "" not in got


def test_best_rated(spark, tmp_path):
    out = str(tmp_path / "best")
    file_jobs.best_rated_movies_job(spark, *_paths(), out, k=10, min_each=10)
    got = dict(readback.read_results(spark, out, "::", readback.SCORES_SCHEMA).collect())
    assert len(got) == 10
    for title, score in BEST_RATED.items():
        assert got[title] == score


def test_gender_lists(spark, tmp_path):
    out = str(tmp_path / "gender")
    file_jobs.gender_gap_movies_job(spark, *_paths(), out, k=10, min_each=10)
    male = dict(readback.read_results(spark, out + "/male", "::",
                                      readback.SCORES_SCHEMA).collect())
    female = dict(readback.read_results(spark, out + "/female", "::",
                                        readback.SCORES_SCHEMA).collect())
    assert male[MALE_FIRST[0]] == MALE_FIRST[1]
    assert female[FEMALE_FIRST[0]] == FEMALE_FIRST[1]
