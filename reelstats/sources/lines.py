"""Parsing landed text lines into typed rows, with reasons for rejects.

Each parser returns one row per input line with the typed fields and a
``reason`` column: NULL for a valid line, else the first check it fails.
Valid rows and rejects come from the same pass, so a job can write both
without reading its input twice.

Line formats (fields split at every separator, trailing empty fields dropped,
nothing trimmed):

* ratings ``user::movie::star[::epoch_seconds]``
* users ``user::gender::age::occupation::zip``
* movies ``movie::title::genres``
* keyed counts ``name,count``
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.functions.fields import field, split_fields
from reelstats.functions.integers import parse_integer

TOO_FEW_FIELDS = "too_few_fields"
BAD_INTEGER = "bad_integer"
STAR_OUT_OF_RANGE = "star_out_of_range"
BAD_COUNT = "bad_count"

_KEEP = ["path", "line_no", "line"]


def _bad(value: Column, text: Column) -> Column:
    """True when a present text field did not parse."""
    return value.isNull() & text.isNotNull()


def earliest_copies(landed: DataFrame) -> DataFrame:
    """Lines of each path's earliest landed copy; later re-deliveries drop out.

    The per-path table has one row per file, far fewer than lines; it is
    broadcast after a size check (paths are long strings, so the bound is
    500,000 files) and otherwise shuffle-joined, so in the common case the
    lines themselves are not shuffled.
    """
    from reelstats.operators.joins import broadcast_if_small
    first = broadcast_if_small(landed.groupBy("path").agg(F.min("landed_at").alias("landed_at")),
                               max_rows=500_000)
    return landed.join(first, ["path", "landed_at"], "left_semi")


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """``path, line_no, line, user_id, movie_id, rating, ts, reason``, and
    ``landed_at`` where ``lines`` has it."""
    keep = [*_KEEP, *(["landed_at"] if "landed_at" in lines.columns else [])]
    f = split_fields(F.col("line"), "::")
    parsed = lines.select(*keep, f.alias("f"))
    u, m, s, t = (field(F.col("f"), i) for i in (1, 2, 3, 4))
    parsed = parsed.select(
        *keep,
        F.size("f").alias("n_fields"),
        parse_integer(u).alias("user_id"),
        parse_integer(m).alias("movie_id"),
        parse_integer(s).alias("rating"),
        parse_integer(t, 64).alias("ts"),
        t.isNotNull().alias("has_ts"))
    reason = (F.when(F.col("n_fields") < 3, F.lit(TOO_FEW_FIELDS))
              .when(F.col("user_id").isNull() | F.col("movie_id").isNull()
                    | F.col("rating").isNull()
                    | (F.col("has_ts") & F.col("ts").isNull()), F.lit(BAD_INTEGER))
              .when(~F.col("rating").between(1, 5), F.lit(STAR_OUT_OF_RANGE)))
    return parsed.select(*keep,"user_id", "movie_id", "rating", "ts", reason.alias("reason"))


def parse_user_lines(lines: DataFrame) -> DataFrame:
    """``path, line_no, line, user_id, gender, age, occupation, zip, reason``."""
    f = split_fields(F.col("line"), "::")
    parsed = lines.select(*_KEEP, f.alias("f"))
    c = F.col("f")
    parsed = parsed.select(
        *_KEEP,
        F.size(c).alias("n_fields"),
        parse_integer(field(c, 1)).alias("user_id"),
        field(c, 2).alias("gender"),
        parse_integer(field(c, 3)).alias("age"),
        parse_integer(field(c, 4)).alias("occupation"),
        field(c, 5).alias("zip"))
    reason = (F.when(F.col("n_fields") < 5, F.lit(TOO_FEW_FIELDS))
              .when(F.col("user_id").isNull() | F.col("age").isNull()
                    | F.col("occupation").isNull(), F.lit(BAD_INTEGER)))
    return parsed.select(*_KEEP, "user_id", "gender", "age", "occupation", "zip",
                         reason.alias("reason"))


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """``path, line_no, line, movie_id, raw_title, raw_genres, reason``."""
    f = split_fields(F.col("line"), "::")
    parsed = lines.select(*_KEEP, f.alias("f"))
    c = F.col("f")
    parsed = parsed.select(
        *_KEEP,
        F.size(c).alias("n_fields"),
        parse_integer(field(c, 1)).alias("movie_id"),
        field(c, 2).alias("raw_title"),
        field(c, 3).alias("raw_genres"))
    reason = (F.when(F.col("n_fields") < 3, F.lit(TOO_FEW_FIELDS))
              .when(F.col("movie_id").isNull(), F.lit(BAD_INTEGER)))
    return parsed.select(*_KEEP, "movie_id", "raw_title", "raw_genres", reason.alias("reason"))


def parse_count_lines(lines: DataFrame) -> DataFrame:
    """``path, line_no, line, name, count, reason`` for ``name,count`` lines."""
    f = split_fields(F.col("line"), ",")
    parsed = lines.select(*_KEEP, f.alias("f"))
    c = F.col("f")
    parsed = parsed.select(
        *_KEEP,
        F.size(c).alias("n_fields"),
        field(c, 1).alias("name"),
        parse_integer(field(c, 2)).alias("count"))
    reason = (F.when(F.col("n_fields") < 2, F.lit(TOO_FEW_FIELDS))
              .when(F.col("count").isNull(), F.lit(BAD_COUNT)))
    return parsed.select(*_KEEP, "name", "count", reason.alias("reason"))


def valid(parsed: DataFrame, *columns: str) -> DataFrame:
    """The valid rows of a parsed-lines frame, with the given columns."""
    return parsed.where(F.col("reason").isNull()).select(*columns)


def rejects(parsed: DataFrame) -> DataFrame:
    """``path, line_no, line, reason`` of every invalid line."""
    return parsed.where(F.col("reason").isNotNull()).select(*_KEEP, "reason")


def last_entry_per_key(parsed: DataFrame, key: str, *columns: str) -> DataFrame:
    """For each key with a valid line, the fields of its last valid line.

    "Last" is the greatest ``(path, line_no)``; the choice is a max-by
    aggregate, so it needs one shuffle on the key and no sort.
    """
    ok = parsed.where(F.col("reason").isNull())
    latest = F.max_by(F.struct(*columns), F.struct("path", "line_no"))
    return (ok.groupBy(key).agg(latest.alias("e"))
            .select(key, *(F.col(f"e.{c}").alias(c) for c in columns)))


def with_status(parsed: DataFrame) -> DataFrame:
    """Adds ``status``: 'valid' or 'rejected', for one-pass partitioned writes."""
    return parsed.withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected")))


def parsed_ratings(lines: DataFrame) -> DataFrame:
    """Valid rating lines of each path's earliest copy:
    ``path, line_no, user_id, movie_id, rating, ts``."""
    source = earliest_copies(lines) if "landed_at" in lines.columns else lines
    return valid(parse_rating_lines(source),
                 "path", "line_no", "user_id", "movie_id", "rating", "ts")


def user_profiles(lines: DataFrame) -> DataFrame:
    """``user_id, gender, age, occupation, zip`` from each user's last valid line."""
    return last_entry_per_key(parse_user_lines(lines), "user_id",
                              "gender", "age", "occupation", "zip")


def movie_catalogue(lines: DataFrame) -> DataFrame:
    """``movie_id, raw_title, raw_genres`` from each movie's last valid line."""
    return last_entry_per_key(parse_movie_lines(lines), "movie_id", "raw_title", "raw_genres")


def key_totals(lines: DataFrame) -> DataFrame:
    """``name, total``: 64-bit sums of the counts of well-formed ``name,count`` lines."""
    ok = valid(parse_count_lines(lines), "name", "count")
    return ok.groupBy("name").agg(F.sum(F.col("count").cast("bigint")).alias("total"))
