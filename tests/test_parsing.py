"""Parsing landed lines, strict integers, fields, titles and words."""

import pytest
from pyspark.sql import functions as F

from reelstats.functions.fields import split_fields
from reelstats.functions.text import words
from reelstats.functions.titles import release_year, title_without_year
from reelstats.sources import lines as parse
from reelstats.sources import tables


def _lines(spark, texts, path="f"):
    return spark.createDataFrame([(path, i + 1, t) for i, t in enumerate(texts)],
                                 tables.LINES_SCHEMA)


def test_split_drops_only_trailing_empty_fields(spark):
    df = spark.createDataFrame([("a::b::",), ("a::b:::",), ("",), ("::a",), ("a::::b",)], "s string")
    got = [r[0] for r in df.select(split_fields(F.col("s"), "::")).collect()]
    assert got == [["a", "b"], ["a", "b", ":"], [], ["", "a"], ["a", "", "b"]]


def test_keyed_count_lines(spark):
    # Made-up malformed lines of every kind the count files contain.
    texts = ["a,1", "a,1,extra", ",1", "a,", "", "a", "a,x", "a, 1", "a,2147483648", "a,+3",
             "a,-2", "﻿a,1", "HOME,2147483647"]
    parsed = parse.parse_count_lines(_lines(spark, texts)).orderBy("line_no").collect()
    assert [(r["name"], r["count"], r["reason"]) for r in parsed] == [
        ("a", 1, None), ("a", 1, None), ("", 1, None), ("a", None, "too_few_fields"),
        (None, None, "too_few_fields"), ("a", None, "too_few_fields"),
        ("a", None, "bad_count"), ("a", None, "bad_count"), ("a", None, "bad_count"),
        ("a", 3, None), ("a", -2, None), ("﻿a", 1, None), ("HOME", 2147483647, None)]
    totals = dict(parse.key_totals(_lines(spark, ["x,2147483647", "x,2147483647"])).collect())
    assert totals == {"x": 4294967294}


def test_rating_lines_reasons(spark):
    # Made-up rating lines, valid and broken.
    texts = ["1::2::3::4", "1::2::3", "1::2::3::", "1::2::3::4::web", "", "# header",
             "﻿1::2::3::4", "1::2::6::4", "1::2::1e3::4", "1:: 2::3", "1::2::3::x",
             "2147483648::1::3", "1,2,3,4", "+1::-2::5::99999999999", "1::2::3::::9"]
    parsed = parse.parse_rating_lines(_lines(spark, texts)).orderBy("line_no").collect()
    assert [r.reason for r in parsed] == [
        None, None, None, None, "too_few_fields", "too_few_fields", "bad_integer",
        "star_out_of_range", "bad_integer", "bad_integer", "bad_integer", "bad_integer",
        "too_few_fields", None, "bad_integer"]
    assert (parsed[1].ts, parsed[13].user_id, parsed[13].movie_id, parsed[13].ts) == \
        (None, 1, -2, 99999999999)


def test_profiles_and_catalogue_keep_last_valid_line(spark):
    users = _lines(spark, ["1::m::25::7::02139", "1::M::25::7::02139", "2::F::x::1::1",
                           "3::F::1::2", "4:: F ::1::2::zip::extra"])
    got = sorted(tuple(r) for r in parse.user_profiles(users).collect())
    assert got == [(1, "M", 25, 7, "02139"), (4, " F ", 1, 2, "zip")]
    movies = _lines(spark, ["1::A (1990)::Drama", "1::A  (1990)::Drama", "2::B::", "abc::C::D",
                            "12", "3::C::Comedy|"])
    got = sorted(tuple(r) for r in parse.movie_catalogue(movies).collect())
    assert got == [(1, "A  (1990)", "Drama"), (3, "C", "Comedy|")]


@pytest.mark.parametrize("raw,title,year", [
    ("Quiet Harbour, The (1990)", "Quiet Harbour, The", 1990),
    ("Film (1994) (Director's Cut)", "Film (1994) (Director's Cut)", None),
    ("  Doubled  Blanks (1977)  ", "  Doubled  Blanks", 1977),
    ("No Year", "No Year", None),
    ("Two (1990)(1991)", "Two (1990)", 1991),
    ("Tab\t(2001)\t", "Tab", 2001),
    ("Odd (199)", "Odd (199)", None),
    ("Line (2001) ", "Line (2001) ", None),
])
def test_release_year_suffix(spark, raw, title, year):
    row = spark.createDataFrame([(raw,)], "t string").select(
        title_without_year(F.col("t")).alias("title"), release_year(F.col("t")).alias("year")
    ).first()
    assert (row.title, row.year) == (title, year)


def test_words_lowercase_and_split_on_marks(spark):
    # Composed and decomposed accents, apostrophes, emoji, CJK and digits.
    text = "Café café DON'T \U0001F600 東京 x2 ÅNGSTRÖM"
    got = spark.createDataFrame([(text,)], "t string").select(words(F.col("t"))).first()[0]
    assert got == ["café", "cafe", "don", "t", "東京", "x2", "ångström"]
