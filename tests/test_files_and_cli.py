"""Text files in, text lines out: the reader, the sinks, readback and the command line."""

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reelstats.plans import cli
from reelstats.sources import readback, sinks
from reelstats.sources.files import read_lines, read_text_files


def _write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_line_numbers_survive_file_splits(spark, tmp_path):
    folder = str(tmp_path / "in")
    a = [f"line {i} " + "x" * (i % 17) for i in range(1, 400)]
    b = ["", "second file", "", "end"]
    _write(folder, "a.txt", a)
    _write(folder, "b.txt", b)
    _write(folder, "_SUCCESS", ["marker"])
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        df = read_text_files(spark, folder)
        assert df.rdd.getNumPartitions() > 4
        rows = df.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    got = {(os.path.basename(r.path), r.line_no): r.line for r in rows}
    expected = {("a.txt", i + 1): t for i, t in enumerate(a)}
    expected.update({("b.txt", i + 1): t for i, t in enumerate(b)})
    assert got == expected


def test_pairs_round_trip_and_refuse_bad_keys(spark, tmp_path):
    df = spark.createDataFrame([("a", 1.0 / 3), ("", 4.560509554140127), ("b::c", 1e-300)],
                               "title string, score double")
    out = str(tmp_path / "scores")
    sinks.write_scores(df.where(F.col("title") != "b::c"), out)
    back = dict(readback.read_results(spark, out, "::", readback.SCORES_SCHEMA).collect())
    assert back == {"a": 1.0 / 3, "": 4.560509554140127}
    with pytest.raises(PySparkException):
        sinks.write_scores(df, str(tmp_path / "bad"))
    with pytest.raises(PySparkException):
        sinks.write_scores(df.where(F.col("title") == "a"), out)


def test_names_that_begin_with_a_byte_order_mark_survive(spark, tmp_path):
    # Made-up names; the first and only line of a file loses its mark in Spark's reader.
    for number, rows in enumerate([[("\ufeffa", 1), ("b", 2), ("\ufeffc", 3)], [("\ufeff", 1)], [("a", 1)]]):
        out = str(tmp_path / f"counts{number}")
        sinks.write_counts(spark.createDataFrame(rows, "name string, total long").coalesce(1), out, "name", "total")
        assert sorted(map(tuple, readback.read_results(spark, out, ",", readback.COUNTS_SCHEMA).collect())) == sorted(rows)


def test_readback_rejects_lines_with_other_field_counts(spark, tmp_path):
    folder = str(tmp_path / "res")
    _write(folder, "part-00000", ["a,1", "b,2,3"])
    with pytest.raises(PySparkException):
        readback.read_results(spark, folder, ",", readback.COUNTS_SCHEMA).collect()


def test_readback_skips_markers_and_checksums(spark, tmp_path):
    folder = str(tmp_path / "res")
    _write(folder, "part-00000", ["a,1", "b,2"])
    _write(folder, "_SUCCESS", [""])
    _write(folder, ".part-00000.crc", ["garbage"])
    _write(folder, "part-00000.crc", ["garbage"])
    got = sorted(tuple(r) for r in readback.read_results(spark, folder, ",",
                                                         readback.COUNTS_SCHEMA).collect())
    assert got == [("a", 1), ("b", 2)]


def test_key_totals_command(spark, tmp_path):
    # Made-up count files: a hot name in several spellings, malformed lines.
    src = str(tmp_path / "counts")
    _write(src, "part-1.csv", ["home,1", "home,5", "HOME,2", " home,3", "a,", ",4"])
    _write(src, "part-2.csv", ["home,2147483647", "b,1,extra", "b, 1", "c"])
    out, rejects = str(tmp_path / "out"), str(tmp_path / "rejects")
    assert cli.main(["key-totals", src, out, "--rejects", rejects]) == 0
    got = dict(readback.read_results(spark, out, ",", readback.COUNTS_SCHEMA).collect())
    assert got == {"home": 2147483653, "HOME": 2, " home": 3, "": 4, "b": 1}
    reasons = sorted(r.reason for r in spark.read.parquet(rejects).collect())
    assert reasons == ["bad_count", "too_few_fields", "too_few_fields"]
    with pytest.raises(FileExistsError):
        cli.main(["key-totals", src, out])


def test_movie_report_commands(spark, tmp_path):
    # Made-up rating, user and movie files.
    ratings, users, movies = (str(tmp_path / n) for n in ("r", "u", "m"))
    _write(ratings, "r.dat", [f"{u}::{m}::{(u + m) % 5 + 1}::{1000 + u}"
                              for u in range(1, 7) for m in range(1, 4)])
    _write(users, "u.dat", ["1::M::25::1::1", "2::M::25::1::1", "3::M::25::1::1",
                            "4::F::25::1::1", "5::F::25::1::1", "6::F::25::1::1"])
    _write(movies, "m.dat", ["1::One (1990)::Drama", "2::Two, The::Comedy|Drama",
                             "3::Three (2001)::Action"])
    out = str(tmp_path / "best")
    cli.main(["best-rated", ratings, users, movies, out, "--k", "2", "--min-each", "3"])
    lines = sorted(r.value for r in spark.read.text(out).collect())
    assert len(lines) == 2 and all("::" in line for line in lines)
    gap = str(tmp_path / "gap")
    cli.main(["gender-gap", ratings, users, movies, gap, "--k", "3", "--min-each", "3"])
    assert spark.read.text(gap + "/male").count() == 3
    assert spark.read.text(gap + "/female").count() == 3
    words = str(tmp_path / "words")
    cli.main(["title-word-count", movies, words, "--sql"])
    got = dict(readback.read_results(spark, words, ",", readback.COUNTS_SCHEMA).collect())
    assert got == {"one": 1, "two": 1, "the": 1, "three": 1}


def test_ingest_command_takes_each_file_once(spark, tmp_path):
    # Made-up rating files; r1.dat is delivered again later with other lines.
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    _write(landing, "r1.dat", ["﻿1::10::4::100", "1::11::9", "﻿2::3::1"])
    assert cli.main(["ingest", landing, state]) == 0
    _write(landing, "r1.dat", ["7::7::1"])
    _write(landing, "r2.dat", ["2::10::3"])
    assert cli.main(["ingest", landing, state]) == 0
    from reelstats.plans import maintenance
    got = sorted((os.path.basename(r.path), r.line_no, r.user_id, r.movie_id, r.rating, r.ts)
                 for r in maintenance.ingested_ratings(spark, state).collect())
    # A byte-order mark at the very start of a file is dropped by the text
    # reader; one at the start of a later line stays and spoils the field.
    assert got == [("r1.dat", 1, 1, 10, 4, 100), ("r2.dat", 1, 2, 10, 3, None)]
    reasons = sorted((r.line_no, r.reason)
                     for r in maintenance.quarantined_lines(spark, state).collect())
    assert reasons == [(2, "star_out_of_range"), (3, "bad_integer")]


def test_reader_handles_empty_files_and_crlf(spark, tmp_path):
    folder = tmp_path / "odd"
    folder.mkdir()
    (folder / "empty.txt").write_bytes(b"")
    (folder / "newline.txt").write_bytes(b"\n")
    (folder / "crlf.txt").write_bytes(b"one\r\ntwo\r\n\r\nthree")
    got = sorted((os.path.basename(r.path), r.line_no, r.line)
                 for r in read_text_files(spark, str(folder)).collect())
    assert got == [("crlf.txt", 1, "one"), ("crlf.txt", 2, "two"), ("crlf.txt", 3, ""),
                   ("crlf.txt", 4, "three"), ("newline.txt", 1, "")]


def test_latin1_movie_files_keep_their_accents(spark, tmp_path):
    folder = tmp_path / "movies"
    folder.mkdir()
    (folder / "movies.dat").write_bytes("1::Caf\u00e9 S\u00f8r (1999)::Drama\n".encode("latin-1"))
    for numbered in (True, False):
        lines = read_lines(spark, str(folder), encoding="ISO-8859-1", numbered=numbered)
        assert [r.line for r in lines.collect()] == ["1::Caf\u00e9 S\u00f8r (1999)::Drama"]


def test_requested_pairs_get_one_prediction_each(spark, tmp_path):
    _write(str(tmp_path / "ratings"), "r.dat", ["1::10::5", "1::11::4", "2::10::1", "bad"])
    _write(str(tmp_path / "requests"), "q.csv", ["1,10", "1,-1", "-1,10", "-1,-1"])
    out = str(tmp_path / "out")
    assert cli.main(["predict", str(tmp_path / "ratings"), out, "--requests", str(tmp_path / "requests")]) == 0
    got = {(r.user_id, r.movie_id): r.prediction for r in spark.read.parquet(out).collect()}
    assert set(got) == {(1, 10), (1, -1), (-1, 10), (-1, -1)}
    assert all(1 <= star <= 5 for star in got.values())
