"""Incremental and table-writing jobs: final tables and restart laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelstats.plans import maintenance as mt
from reelstats.plans import maintenance_sql as sql
from reelstats.sources import tables, versioned

from .conftest import assert_matches_sql, assert_same_rows, data_dir, rows_of

CASES = [
    (mt.run_incremental_movie_stats_merge, sql.INCREMENTAL_MOVIE_STATS_MERGE_SQL),
    (mt.run_write_ratings_by_month, sql.WRITE_RATINGS_BY_MONTH_SQL),
    (mt.run_clean_ratings, sql.CLEAN_RATINGS_TABLE_SQL),
    (mt.run_ingest_rating_files, sql.INGEST_RATING_FILES_SQL),
    (mt.run_load_user_profiles, sql.LOAD_USER_PROFILES_SQL),
    (mt.run_load_movie_catalog, sql.LOAD_MOVIE_CATALOG_SQL),
    (mt.run_upsert_current_ratings, sql.CURRENT_RATINGS_TABLE_SQL),
    (mt.run_enriched_ratings, sql.ENRICHED_RATINGS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_final_table_matches_sql(spark, job, statement, folder):
    path = data_dir(folder)
    assert_matches_sql(job(spark, path), statement, path)


def _rows(df):
    return rows_of(df.toPandas())


def test_daily_merge_is_order_and_batch_independent(spark, tmp_path):
    ratings = tables.ratings(spark, data_dir("sf0.001"))
    one = str(tmp_path / "one")
    many = str(tmp_path / "many")
    assert mt.merge_daily_totals(spark, ratings, one) > 0
    mt.merge_daily_totals(spark, ratings, many, max_days_per_commit=200)
    assert len(versioned.committed_versions(spark, many + "/days")) > 1
    assert_same_rows(_rows(mt.running_totals(spark, one)), _rows(mt.running_totals(spark, many)))
    # Merging again finds no new day and changes nothing.
    assert mt.merge_daily_totals(spark, ratings, one) == 0
    assert_same_rows(_rows(mt.running_totals(spark, one)), _rows(mt.running_totals(spark, many)))


def test_daily_merge_resumes_after_partial_runs(spark, tmp_path):
    ratings = tables.ratings(spark, data_dir("sf0.001"))
    state = str(tmp_path / "state")
    cutoff = dt.datetime(2001, 6, 1)
    mt.merge_daily_totals(spark, ratings.where(F.col("received_at") < cutoff), state)
    mt.merge_daily_totals(spark, ratings, state)
    fresh = str(tmp_path / "fresh")
    mt.merge_daily_totals(spark, ratings, fresh)
    assert_same_rows(_rows(mt.running_totals(spark, state)), _rows(mt.running_totals(spark, fresh)))


def test_rewriting_a_month_replaces_only_that_month(spark, tmp_path):
    ratings = tables.ratings(spark, data_dir("sf0.001"))
    path = str(tmp_path / "monthly")
    mt.write_ratings_by_month(ratings, path)
    before = mt.read_ratings_by_month(spark, path)
    month = before.where(F.col("month").isNotNull()).select("month").first()[0]
    in_month = F.col("ts").between(
        int(dt.datetime(month.year, month.month, 1, tzinfo=dt.timezone.utc).timestamp()),
        int(dt.datetime(month.year + month.month // 12, month.month % 12 + 1, 1,
                        tzinfo=dt.timezone.utc).timestamp()) - 1)
    # Rewrite that month from half of its rows: other months must stay whole.
    subset = ratings.where(in_month & (F.col("user_id") % 2 == 0))
    expected_other = _rows(before.where(F.col("month") != month))
    mt.write_ratings_by_month(subset, path)
    after = mt.read_ratings_by_month(spark, path)
    assert_same_rows(_rows(after.where(F.col("month") != month)), expected_other)
    assert after.where(F.col("month") == month).count() == \
        mt.rating_ops.clean_ratings(subset).count()
    assert after.where(F.col("month").isNull()).count() == \
        before.where(F.col("month").isNull()).count()


def test_ingestion_in_landings_equals_one_run(spark, tmp_path):
    landed = tables.lines(spark, data_dir("sf0.01"), "rating_lines")
    times = sorted({r.landed_at for r in landed.select("landed_at").distinct().collect()})
    stepwise = str(tmp_path / "stepwise")
    for cutoff in (times[len(times) // 3], times[2 * len(times) // 3], times[-1]):
        mt.ingest_rating_files(spark, landed.where(F.col("landed_at") <= cutoff), stepwise)
    # Everything again: every path is in the ledger, nothing happens.
    assert mt.ingest_rating_files(spark, landed, stepwise) is None
    once = str(tmp_path / "once")
    mt.ingest_rating_files(spark, landed, once)
    assert_same_rows(_rows(mt.ingested_ratings(spark, stepwise)),
                     _rows(mt.ingested_ratings(spark, once)))
    assert_same_rows(_rows(mt.quarantined_lines(spark, stepwise)),
                     _rows(mt.quarantined_lines(spark, once)))


def test_a_day_merged_at_noon_and_at_night_counts_all_rows(spark, tmp_path):
    rows = [(1, 7, 4, 0, dt.datetime(2001, 5, 1, 11)), (2, 7, 5, 0, dt.datetime(2001, 5, 1, 22))]
    ratings = spark.createDataFrame(rows, tables.RATINGS_SCHEMA)
    state = str(tmp_path / "state")
    for hour in (12, 23):
        assert mt.merge_daily_totals(spark, ratings.where(F.hour("received_at") < hour), state) == 1
    assert mt.merge_daily_totals(spark, ratings, state) == 0
    assert _rows(mt.running_totals(spark, state)) == [(7, 2, 9, 4.5)]


def test_ingestion_resumes_after_a_stop_before_commit(spark, tmp_path):
    landed = tables.lines(spark, data_dir("sf0.001"), "rating_lines")
    state = str(tmp_path / "state")
    # A stopped run: batch data written, ledger entry missing.
    from reelstats.sources import lines as parse
    parsed = parse.with_status(parse.parse_rating_lines(parse.earliest_copies(landed)
                                                        .drop("landed_at")))
    versioned.write_version(parsed.limit(10), state + "/batches", 1, partition_by=["status"])
    assert mt.ingested_ratings(spark, state).count() == 0
    assert mt.ingest_rating_files(spark, landed, state) == 1
    once = str(tmp_path / "once")
    mt.ingest_rating_files(spark, landed, once)
    assert_same_rows(_rows(mt.ingested_ratings(spark, state)),
                     _rows(mt.ingested_ratings(spark, once)))


def test_current_ratings_ignore_batching_and_replays(spark, tmp_path):
    ratings = tables.ratings(spark, data_dir("sf0.01"))
    root = str(tmp_path / "current")
    cutoff = dt.datetime(2001, 9, 1)
    mt.merge_current_ratings(spark, ratings.where(F.col("received_at") >= cutoff), root)
    mt.merge_current_ratings(spark, ratings.where(F.col("received_at") < cutoff), root)
    mt.merge_current_ratings(spark, ratings.sample(0.3, seed=1), root)
    once = str(tmp_path / "once")
    mt.merge_current_ratings(spark, ratings, once)
    assert_same_rows(_rows(mt.current_ratings_table(spark, root)),
                     _rows(mt.current_ratings_table(spark, once)))


def test_large_current_ratings_are_read_in_parts_of_bounded_size(spark, tmp_path, monkeypatch):
    parts = int(spark.conf.get("spark.sql.shuffle.partitions")) + 5
    monkeypatch.setattr(mt, "PART_ROWS", 100)
    events = spark.range(100 * parts).selectExpr("id AS user_id", "id % 7 AS movie_id", "3 AS rating", "id AS ts",
                                                 "timestamp_seconds(id) AS received_at")
    root = str(tmp_path / "table")
    mt.merge_current_ratings(spark, events, root)
    current = mt.current_ratings_table(spark, root)
    assert current.rdd.getNumPartitions() == parts
    assert_same_rows(_rows(current), [(i, i % 7, 3, i) for i in range(100 * parts)])
