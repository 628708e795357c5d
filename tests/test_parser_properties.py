"""The line parsers against a plain-Python statement of the same rules, on
generated lines full of separators, signs, blanks and odd characters."""

from hypothesis import given, settings
from hypothesis import strategies as st

from reelstats.sources import lines as parse
from reelstats.sources import tables

ALPHABET = st.sampled_from(list("0123456789::,,+- \t#xé") + ["﻿", "2147483648", "99"])
LINE = st.lists(ALPHABET, max_size=14).map("".join)


def _fields(line: str, sep: str) -> list[str]:
    parts = line.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _int(text, bits=32):
    if text is None or not text or any(c not in "+-0123456789" for c in text):
        return None
    body = text[1:] if text[0] in "+-" else text
    if not body or not body.isdigit() or not body.isascii():
        return None
    value = int(text)
    limit = 2 ** (bits - 1)
    return value if -limit <= value < limit else None


def _rating(line):
    f = _fields(line, "::")
    if len(f) < 3:
        return "too_few_fields"
    u, m, s = (_int(x) for x in f[:3])
    ts_bad = len(f) >= 4 and _int(f[3], 64) is None
    if u is None or m is None or s is None or ts_bad:
        return "bad_integer"
    if not 1 <= s <= 5:
        return "star_out_of_range"
    return None


def _count(line):
    f = _fields(line, ",")
    if len(f) < 2:
        return "too_few_fields"
    return "bad_count" if _int(f[1]) is None else None


def _frame(spark, texts):
    return spark.createDataFrame([("p", i, t) for i, t in enumerate(texts)], tables.LINES_SCHEMA)


@settings(max_examples=5, deadline=None)
@given(st.lists(LINE, min_size=50, max_size=200))
def test_rating_line_reasons(spark, texts):
    got = {r.line_no: r.reason for r in parse.parse_rating_lines(_frame(spark, texts)).collect()}
    assert got == {i: _rating(t) for i, t in enumerate(texts)}


@settings(max_examples=5, deadline=None)
@given(st.lists(LINE, min_size=50, max_size=200))
def test_count_line_reasons(spark, texts):
    rows = parse.parse_count_lines(_frame(spark, texts)).collect()
    got = {r.line_no: (r["reason"], r["count"]) for r in rows}
    expected = {}
    for i, t in enumerate(texts):
        reason = _count(t)
        expected[i] = (reason, _int(_fields(t, ",")[1]) if reason is None else
                       (_int(_fields(t, ",")[1]) if len(_fields(t, ",")) >= 2 else None))
    assert got == expected
