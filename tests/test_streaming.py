"""Streaming jobs on small landing folders built by the tests.

Each test lands files in steps, runs the job after each step with the same
state folder (a restart from saved progress) and compares the final result
with the batch computation over everything that landed.
"""

import datetime as dt
import os
import time

from reelstats.operators import ratings as rating_ops
from reelstats.operators import rankings
from reelstats.sources import lines as parse
from reelstats.sources import tables, versioned
from reelstats.streaming import jobs
from reelstats.streaming.runner import changelog_writer, latest_by_key

from .conftest import assert_same_rows, rows_of

_counter = {"t": time.time() - 10_000}


def land(spark, folder, rows, schema):
    """Write one landing file; later files get later modification times."""
    count = len(os.listdir(folder)) if os.path.isdir(folder) else 0
    path = os.path.join(folder, f"chunk={count:04d}")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    _counter["t"] += 10
    for name in os.listdir(path):
        os.utime(os.path.join(path, name), (_counter["t"], _counter["t"]))


def _ts(day, hour=12):
    return int(dt.datetime(2001, 1, day, hour, tzinfo=dt.timezone.utc).timestamp())


def _at(day, hour=12):
    return dt.datetime(2001, 1, day, hour)


def _events():
    # Made-up rating events: repeats, a re-rating, an invalid star, a NULL ts.
    first = [(1, 10, 4, _ts(1), _at(1)), (1, 10, 4, _ts(1), _at(1)), (2, 10, 5, _ts(1), _at(1, 13)),
             (3, 11, 0, _ts(1), _at(1, 14)), (4, 11, 3, None, _at(2))]
    second = [(1, 10, 2, _ts(3), _at(3)), (2, 11, 1, _ts(3), _at(3)), (1, 10, 4, _ts(1), _at(1))]
    # The third file also re-sends a row with a NULL ts that arrived in the first.
    third = [(5, 12, 5, _ts(6), _at(6)), (6, 12, 4, _ts(6), _at(6, 1)), (4, 11, 3, None, _at(2))]
    return [first, second, third]


def _rows(df):
    return rows_of(df.toPandas())


def _run_in_steps(spark, tmp_path, run, result, batch_rows):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    seen = []
    for chunk in _events():
        land(spark, landing, chunk, tables.RATINGS_SCHEMA)
        seen += chunk
        run(landing, state)
    run(landing, state)  # nothing new: results stay
    everything = spark.createDataFrame(seen, tables.RATINGS_SCHEMA)
    assert_same_rows(_rows(result(state)), _rows(batch_rows(everything)))


def test_movie_stats_resume(spark, tmp_path):
    _run_in_steps(spark, tmp_path,
                  lambda l, s: jobs.stream_movie_rating_stats(spark, l, s),
                  lambda s: jobs.movie_rating_stats_result(spark, s),
                  rating_ops.movie_rating_stats)


def test_dedup_drops_copies_across_files(spark, tmp_path):
    _run_in_steps(spark, tmp_path,
                  lambda l, s: jobs.stream_dedup_ratings(spark, l, s),
                  lambda s: jobs.dedup_ratings_result(spark, s),
                  lambda df: df.dropDuplicates())


def test_current_ratings_replays_change_nothing(spark, tmp_path):
    _run_in_steps(spark, tmp_path,
                  lambda l, s: jobs.stream_current_ratings(spark, l, s),
                  lambda s: jobs.current_ratings_result(spark, s),
                  rating_ops.current_ratings)


def test_changelogs_are_merged_and_stay_right(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MERGE_EVERY", 2)
    root = str(tmp_path / "totals")
    schema = "word string, n long"
    write = changelog_writer(root, ["word"], spark.createDataFrame([], schema).schema)
    # Made-up totals: 'a' changes in every batch, each other word in one; batch 3 is replayed.
    for batch_id in (0, 1, 2, 3, 3, 4):
        rows = [("a", batch_id), (f"w{batch_id}", 1)]
        write(spark.createDataFrame(rows, schema), batch_id)
    changes = versioned.read_changes(spark, root, spark.createDataFrame([], schema).schema)
    assert {r.v for r in changes.select("v").distinct().collect()} == {3, 4}
    got = dict(latest_by_key(spark, root, ["word"], changes.drop("v").schema).collect())
    assert got == {"a": 4} | {f"w{i}": 1 for i in range(5)}


def test_current_ratings_stay_right_when_merged(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MERGE_EVERY", 2)
    test_current_ratings_replays_change_nothing(spark, tmp_path)


def test_top_rated_movies_refresh(spark, tmp_path):
    users = spark.createDataFrame([(1, "M"), (2, "F"), (4, "F"), (5, "M"), (6, "F")],
                                  "user_id long, gender string")
    movies = spark.createDataFrame([(10, "Ten (2000)", "Drama"), (11, "Eleven", "Comedy"),
                                    (12, "Twelve (1999)", "")],
                                   "movie_id long, raw_title string, raw_genres string")
    _run_in_steps(spark, tmp_path,
                  lambda l, s: jobs.stream_top_rated_movies(spark, l, users, movies, s, k=2,
                                                            min_each=1),
                  lambda s: jobs.top_rated_movies_result(spark, s),
                  lambda df: rankings.top_rated_movies(df, users, movies, k=2, min_each=1))


def test_daily_counts_drop_rows_of_closed_days(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    # Made-up events on days 1 and 2, then day 10, then late rows.
    land(spark, landing, [(1, 1, 3, _ts(1), _at(1)), (1, 2, 3, _ts(2), _at(2))],
         tables.RATINGS_SCHEMA)
    jobs.stream_daily_rating_counts(spark, landing, state)
    # Day 10 moves the watermark to day 8: day 1 closes.
    land(spark, landing, [(2, 1, 4, _ts(10), _at(10))], tables.RATINGS_SCHEMA)
    jobs.stream_daily_rating_counts(spark, landing, state)
    # A late row for closed day 1 and one for open day 9.
    land(spark, landing, [(3, 1, 4, _ts(1, 5), _at(11)), (3, 2, 4, _ts(9), _at(11))],
         tables.RATINGS_SCHEMA)
    jobs.stream_daily_rating_counts(spark, landing, state)
    got = {r.day.day: r.n for r in jobs.daily_rating_counts_result(spark, state).collect()}
    assert got == {1: 1, 2: 1, 9: 1, 10: 1}


def test_key_totals_and_rejects_resume(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    # Made-up count files with malformed lines.
    files = [[("a.csv", 1, "home,2"), ("a.csv", 2, "home,x"), ("a.csv", 3, "HOME,1")],
             [("b.csv", 1, "home,2147483647"), ("b.csv", 2, ""), ("b.csv", 3, ",5")]]
    seen = []
    for rows in files:
        land(spark, landing, rows, tables.LINES_SCHEMA)
        seen += rows
        jobs.stream_key_totals(spark, landing, state)
    everything = spark.createDataFrame(seen, tables.LINES_SCHEMA)
    assert_same_rows(_rows(jobs.key_totals_result(spark, state)),
                     _rows(parse.key_totals(everything)))
    rejects = spark.read.parquet(f"{state}/rejects")
    assert sorted((r.path, r.line_no, r.reason) for r in rejects.collect()) == [
        ("a.csv", 2, "bad_count"), ("b.csv", 2, "too_few_fields")]


def test_word_count_resume(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    # Made-up text files.
    files = [[("d1", 1, "Hello, hello world!")], [("d2", 1, "Wörld—hello 42")]]
    seen = []
    for rows in files:
        land(spark, landing, rows, tables.LINES_SCHEMA)
        seen += rows
        jobs.stream_text_word_count(spark, landing, state)
    got = {r.word: r.n for r in jobs.text_word_count_result(spark, state).collect()}
    assert got == {"hello": 3, "world": 1, "wörld": 1, "42": 1}


def test_rating_ingest_skips_redelivered_paths(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    # Made-up rating files; r1.dat is delivered twice.
    t1, t2 = dt.datetime(2001, 1, 1), dt.datetime(2001, 1, 2)
    land(spark, landing, [("r1.dat", 1, "1::10::4::100", t1), ("r1.dat", 2, "1::11::9", t1)],
         tables.LANDED_LINES_SCHEMA)
    jobs.stream_rating_ingest(spark, landing, state)
    # r1.dat lands again with other content: skipped.  r2.dat is new.
    land(spark, landing, [("r1.dat", 1, "7::7::1", t2), ("r2.dat", 1, "2::10::3", t2)],
         tables.LANDED_LINES_SCHEMA)
    jobs.stream_rating_ingest(spark, landing, state)
    jobs.stream_rating_ingest(spark, landing, state)
    got = sorted(tuple(r) for r in jobs.rating_ingest_result(spark, state).collect())
    assert got == [("r1.dat", 1, 1, 10, 4, 100), ("r2.dat", 1, 2, 10, 3, None)]
    from reelstats.plans import maintenance
    rejected = [tuple(r) for r in maintenance.quarantined_lines(spark, f"{state}/table").collect()]
    assert rejected == [("r1.dat", 2, "1::11::9", "star_out_of_range")]


def test_rating_ingest_takes_whole_copies_from_several_batches(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    # A made-up rating file whose lines land in two files, then a second delivery of it.
    t1, t2 = dt.datetime(2001, 1, 1), dt.datetime(2001, 1, 2)
    for row in (("r1.dat", 1, "1::10::4", t1), ("r1.dat", 2, "2::10::5", t1), ("r1.dat", 1, "1::10::1", t2)):
        land(spark, landing, [row], tables.LANDED_LINES_SCHEMA)
    jobs.stream_rating_ingest(spark, landing, state, max_files_per_trigger=1)
    got = sorted(tuple(r) for r in jobs.rating_ingest_result(spark, state).collect())
    assert got == [("r1.dat", 1, 1, 10, 4, None), ("r1.dat", 2, 2, 10, 5, None)]
