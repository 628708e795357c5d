"""Rating spans and past means against SQL, written-out rows and other orders of arrival."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelstats.operators import history as operators
from reelstats.operators.history import rating_spans, winning_events, with_past_means
from reelstats.operators.ratings import current_ratings
from reelstats.plans import history
from reelstats.sources import tables

from .conftest import assert_matches_sql, assert_same_rows, data_dir, rows_of

SCHEMA = "user_id bigint, movie_id bigint, rating int, ts bigint, received_at timestamp"


def day(number):
    return dt.datetime(2001, 1, number)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("report, sql", [(history.run_rating_history, history.RATING_HISTORY_SQL),
                                         (history.ratings_with_past_means, history.RATINGS_WITH_PAST_MEANS_SQL)])
def test_matches_sql(spark, report, sql, folder):
    assert_matches_sql(report(spark, data_dir(folder)), sql, data_dir(folder))


def test_spans_of_written_out_events(spark):
    events = [(1, 1, 4, 10, day(1)), (1, 1, 4, 10, day(1)), (1, 1, 4, 30, day(2)), (1, 1, 2, 20, day(3)),  # a late event
              (1, 1, 9, 25, day(4)), (1, 1, 5, None, day(5)), (1, 1, 3, 40, day(1)), (1, 1, 1, 40, day(2)),
              (1, 2, 3, None, day(1)), (2, 1, None, 5, day(1))]
    spans = rating_spans(winning_events(spark.createDataFrame(events, SCHEMA))).collect()
    assert set(map(tuple, spans)) == {(1, 1, 5, None, 10), (1, 1, 4, 10, 20), (1, 1, 2, 20, 30), (1, 1, 4, 30, 40),
                                      (1, 1, 1, 40, None), (1, 2, 3, None, None)}


def test_batches_in_any_order_give_the_same_history(spark, tmp_path):
    ratings, root = tables.ratings(spark, data_dir("sf0.001")), str(tmp_path / "history")
    part = F.pmod(F.xxhash64("ts", "movie_id"), F.lit(3))
    for number in (2, 0, 1, 0):
        history.merge_rating_events(spark, ratings.where(part == number), root)
    found = history.rating_history(spark, root)
    whole = rating_spans(winning_events(ratings))
    assert_same_rows(rows_of(found.toPandas()), rows_of(whole.toPandas()))
    open_spans = found.where("valid_to IS NULL").select("user_id", "movie_id", "rating")
    assert_same_rows(rows_of(open_spans.toPandas()), rows_of(current_ratings(ratings).drop("ts").toPandas()))


def test_past_means_of_written_out_rows(spark):
    rows = [(1, 7, 4, 100, day(1)), (1, 7, 4, 100, day(1)), (2, 7, 1, 90_000, day(1)), (1, 8, 2, 90_001, day(1)),
            (1, 7, 5, 90_001, day(1)), (3, 7, 0, 5, day(1)), (3, 7, 3, None, day(1)), (3, 7, 3, -5, day(1))]
    found = with_past_means(spark.createDataFrame(rows, SCHEMA)).drop("received_at").collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        (3, 7, 3, -5, 0, None, 0, None), (1, 7, 4, 100, 1, 3.0, 0, None), (1, 7, 4, 100, 1, 3.0, 0, None),
        (2, 7, 1, 90_000, 3, 11 / 3, 0, None), (1, 8, 2, 90_001, 0, None, 2, 4.0), (1, 7, 5, 90_001, 4, 3.0, 2, 4.0)], key=str)


def test_past_means_with_and_without_frequent_ids(spark, monkeypatch):
    ratings, found = tables.ratings(spark, data_dir("sf0.001")), []
    for share in (0.5, 0.0005):  # hardly any id is frequent, or every one
        monkeypatch.setattr(operators, "FREQUENT", share)
        found.append(rows_of(with_past_means(ratings).toPandas()))
    assert_same_rows(*found)


def test_past_means_leave_out_rows_without_an_id(spark):
    rows = [(1, 7, 4, 100, day(1)), (None, 7, 1, 50, day(1)), (1, None, 2, 60, day(1)), (1, 7, 2, 200, None)]
    found = with_past_means(spark.createDataFrame(rows, SCHEMA)).drop("received_at").collect()
    assert set(map(tuple, found)) == {(1, 7, 4, 100, 0, None, 0, None), (1, 7, 2, 200, 1, 4.0, 1, 4.0)}
    assert with_past_means(spark.createDataFrame([], SCHEMA)).count() == 0


def test_past_means_read_the_ratings_once_for_each_use(spark):
    """The movies' means are not computed again for the users' sums."""
    plan = with_past_means(tables.ratings(spark, data_dir("sf0.001")))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 2
