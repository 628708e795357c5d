"""Streaming jobs: ingestion, running statistics, rankings, upserts, dedup.

Each ``stream_*`` function processes what has landed in its input folder
(``trigger(availableNow=True)``) and can be called again later, or after a
stop, with the same ``state_dir``: the checkpoint below it records the
files already read, and the outputs below it are keyed by batch id.  The
matching ``*_result`` function reads the current result table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.functions.text import words
from reelstats.operators import rankings
from reelstats.operators.movies import clean_titles
from reelstats.operators.sessions import PARTS, merged_sessions, session_parts
from reelstats.operators.users import gendered_users
from reelstats.operators.ratings import RATING_COLUMNS, utc_date, valid_ratings
from reelstats.plans import maintenance
from reelstats.sources import lines as parse
from reelstats.sources import tables, versioned
from reelstats.streaming.runner import (changelog_writer, latest_by_key, read_stream,
                                        run_until_caught_up)

def _ratings(spark: SparkSession, folder: str, max_files: int | None) -> DataFrame:
    return read_stream(spark, folder, tables.RATINGS_SCHEMA, max_files)


# --- Ingestion of rating files, exactly once per path -----------------------

def stream_rating_ingest(spark: SparkSession, landing: str, state_dir: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Ingest landed rating-file lines (``path, line_no, line, landed_at``) as
    they arrive, with the ledger, quarantine and commit rules of
    ``maintenance.ingest_rating_files``.  The lines of one copy may be spread
    over several files and micro-batches."""
    stream = read_stream(spark, landing, tables.LANDED_LINES_SCHEMA, max_files_per_trigger)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        maintenance.ingest_rating_files(spark, batch, f"{state_dir}/table", batch_id + 1)
        batch.unpersist()
    run_until_caught_up(stream, f"{state_dir}/checkpoint", "append", ingest)


def rating_ingest_result(spark: SparkSession, state_dir: str) -> DataFrame:
    return maintenance.ingested_ratings(spark, f"{state_dir}/table")


# --- Running per-movie statistics --------------------------------------------

_MOVIE_TOTALS = T.StructType([T.StructField("movie_id", T.LongType()),
                              T.StructField("n", T.LongType()),
                              T.StructField("total", T.LongType())])


def stream_movie_rating_stats(spark: SparkSession, landing: str, state_dir: str,
                              max_files_per_trigger: int | None = None) -> None:
    """Per-movie count and star sum of valid ratings, kept in the state store;
    each micro-batch's changed movies go to the changelog.  No watermark:
    late rows always count."""
    totals = (valid_ratings(_ratings(spark, landing, max_files_per_trigger))
              .groupBy("movie_id")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").cast("bigint").alias("total")))
    run_until_caught_up(totals, f"{state_dir}/checkpoint", "update",
                        changelog_writer(f"{state_dir}/totals", ["movie_id"], _MOVIE_TOTALS))


def movie_rating_stats_result(spark: SparkSession, state_dir: str) -> DataFrame:
    current = latest_by_key(spark, f"{state_dir}/totals", ["movie_id"], _MOVIE_TOTALS)
    return current.select("movie_id", "n", (F.col("total") / F.col("n")).alias("avg_rating"))


# --- Keyed totals of count files ---------------------------------------------

_KEY_TOTALS = T.StructType([T.StructField("name", T.StringType()),
                            T.StructField("total", T.LongType())])


def stream_key_totals(spark: SparkSession, landing: str, state_dir: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Per-name 64-bit totals of well-formed ``name,count`` lines; malformed
    lines are appended to ``<state_dir>/rejects`` by a second query."""
    parsed = parse.parse_count_lines(
        read_stream(spark, landing, tables.LINES_SCHEMA, max_files_per_trigger))
    totals = (parsed.where(F.col("reason").isNull()).groupBy("name")
              .agg(F.sum(F.col("count").cast("bigint")).alias("total")))
    run_until_caught_up(totals, f"{state_dir}/checkpoint", "update",
                        changelog_writer(f"{state_dir}/totals", ["name"], _KEY_TOTALS))
    run_until_caught_up(parse.rejects(parsed), f"{state_dir}/rejects-checkpoint", "append",
                        sink_path=f"{state_dir}/rejects")


def key_totals_result(spark: SparkSession, state_dir: str) -> DataFrame:
    return latest_by_key(spark, f"{state_dir}/totals", ["name"], _KEY_TOTALS)


# --- Word counts of text files -------------------------------------------------

_WORD_COUNTS = T.StructType([T.StructField("word", T.StringType()),
                             T.StructField("n", T.LongType())])


def stream_text_word_count(spark: SparkSession, landing: str, state_dir: str,
                           max_files_per_trigger: int | None = None) -> None:
    lines = read_stream(spark, landing, tables.LINES_SCHEMA, max_files_per_trigger)
    counts = (lines.select(F.explode(words(F.col("line"))).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    run_until_caught_up(counts, f"{state_dir}/checkpoint", "update",
                        changelog_writer(f"{state_dir}/totals", ["word"], _WORD_COUNTS))


def text_word_count_result(spark: SparkSession, state_dir: str) -> DataFrame:
    return latest_by_key(spark, f"{state_dir}/totals", ["word"], _WORD_COUNTS)


# --- Top-rated movies against fixed users and movies ---------------------------

_GENDER_TOTALS = T.StructType([
    T.StructField("movie_id", T.LongType()), T.StructField("n", T.LongType()),
    T.StructField("total", T.LongType()), T.StructField("n_male", T.LongType()),
    T.StructField("n_female", T.LongType()),
])


def stream_top_rated_movies(spark: SparkSession, landing: str, users: DataFrame,
                            movies: DataFrame, state_dir: str, k: int = 10,
                            min_each: int = 10, max_files_per_trigger: int | None = None) -> None:
    """Keep per-movie counts by gender up to date and rewrite the top-k ranking
    after every micro-batch.  Late rows are never dropped.

    Each micro-batch is first reduced to one row per user and movie (a user
    with a huge share of the events then has at most one row per movie),
    joined to the users and reduced per movie; those totals are added to the
    previous per-movie snapshot.  Only catalogue movies can rank, so the
    snapshot is bounded by the catalogue.  Snapshot and ranking are
    versioned by batch id and derived from the snapshot before it, so a
    replayed batch rewrites the same versions.
    """
    snapshots, ranking = f"{state_dir}/snapshots", f"{state_dir}/ranking"
    titles = clean_titles(movies).select("movie_id", "title")
    genders = gendered_users(users)
    catalogue = movies.select("movie_id")
    male, female = F.col("gender") == "M", F.col("gender") == "F"

    def refresh(batch: DataFrame, batch_id: int) -> None:
        pairs = (valid_ratings(batch).groupBy("user_id", "movie_id")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").cast("bigint").alias("total")))
        per_movie = (pairs.join(catalogue, "movie_id", "left_semi").join(genders, "user_id")
                     .groupBy("movie_id")
                     .agg(F.sum("n").alias("n"), F.sum("total").alias("total"),
                          F.sum(F.when(male, F.col("n")).otherwise(0)).alias("n_male"),
                          F.sum(F.when(female, F.col("n")).otherwise(0)).alias("n_female")))
        older = versioned.newest_version(spark, snapshots, before=batch_id)
        if older is not None:
            previous = versioned.read_version(spark, snapshots, older, _GENDER_TOTALS)
            per_movie = (previous.unionByName(per_movie).groupBy("movie_id")
                         .agg(*(F.sum(c).alias(c) for c in ("n", "total", "n_male", "n_female"))))
        versioned.write_version(per_movie.select(*_GENDER_TOTALS.fieldNames()), snapshots, batch_id)
        snapshot = versioned.read_version(spark, snapshots, batch_id, _GENDER_TOTALS)
        eligible = (snapshot.where((F.col("n_male") >= min_each) & (F.col("n_female") >= min_each))
                    .join(titles, "movie_id")
                    .select("movie_id", "title", (F.col("total") / F.col("n")).alias("score")))
        top = rankings.top_k(eligible, k, [F.desc("score"), F.asc("movie_id")])
        versioned.write_version(top.select("rank", "movie_id", "title", "score"), ranking, batch_id)

    stream = _ratings(spark, landing, max_files_per_trigger)
    run_until_caught_up(stream, f"{state_dir}/checkpoint", "append", refresh)


def top_rated_movies_result(spark: SparkSession, state_dir: str) -> DataFrame:
    root = f"{state_dir}/ranking"
    newest = versioned.newest_version(spark, root)
    if newest is None:
        return spark.createDataFrame([], _RANKING)
    return versioned.read_version(spark, root, newest, _RANKING)


_RANKING = T.StructType([
    T.StructField("rank", T.IntegerType()), T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()), T.StructField("score", T.DoubleType()),
])


# --- Daily counts with a watermark --------------------------------------------

_DAY_COUNTS = T.StructType([T.StructField("day", T.DateType()),
                            T.StructField("n", T.LongType())])


def stream_daily_rating_counts(spark: SparkSession, landing: str, state_dir: str,
                               delay_seconds: int = 172_800,
                               max_files_per_trigger: int | None = None) -> None:
    """Valid ratings with a ``ts`` per UTC day of ``ts``.  A day closes when the
    watermark (greatest event time seen so far minus ``delay_seconds``) passes
    its end; later rows for a closed day are dropped and its state is freed."""
    events = (valid_ratings(_ratings(spark, landing, max_files_per_trigger))
              .where(F.col("ts").isNotNull())
              .withColumn("event_time", F.timestamp_seconds("ts"))
              .withWatermark("event_time", f"{delay_seconds} seconds"))
    counts = (events.groupBy(F.window("event_time", "1 day").alias("w"))
              .agg(F.count(F.lit(1)).alias("n"))
              .select(utc_date(F.unix_seconds(F.col("w.start"))).alias("day"), "n"))
    run_until_caught_up(counts, f"{state_dir}/checkpoint", "update",
                        changelog_writer(f"{state_dir}/totals", ["day"], _DAY_COUNTS))


def daily_rating_counts_result(spark: SparkSession, state_dir: str) -> DataFrame:
    return latest_by_key(spark, f"{state_dir}/totals", ["day"], _DAY_COUNTS)


# --- Current ratings upsert ------------------------------------------------------

def stream_current_ratings(spark: SparkSession, landing: str, state_dir: str,
                           max_files_per_trigger: int | None = None) -> None:
    """Merge every micro-batch into the current-ratings table; a replayed batch
    changes nothing because the merge keeps a maximum per user and movie."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        maintenance.merge_current_ratings(spark, batch, f"{state_dir}/table", batch_id)
    run_until_caught_up(_ratings(spark, landing, max_files_per_trigger),
                        f"{state_dir}/checkpoint", "append", merge)


def current_ratings_result(spark: SparkSession, state_dir: str) -> DataFrame:
    return maintenance.current_ratings_table(spark, f"{state_dir}/table")


# --- Deduplication -------------------------------------------------------------------

def stream_dedup_ratings(spark: SparkSession, landing: str, state_dir: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Pass each distinct rating row once, across micro-batches and restarts.

    A re-sent copy equals the original in all five columns, ``received_at``
    included.  Each micro-batch is deduplicated by a batch aggregate (copies
    combine inside each task before the shuffle, so a row sent very many
    times costs one row per task), then anti-joined, NULL-safe, with the
    rows passed by earlier batches in the same ``received_at`` range only;
    Parquet statistics skip the rest.  Output is versioned by batch id and
    computed from earlier versions only, so a replayed batch rewrites the
    same rows.
    """
    output = f"{state_dir}/output"

    def dedup(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        fresh = batch.dropDuplicates(RATING_COLUMNS)
        span = batch.agg(F.min("received_at"), F.max("received_at")).first()
        earlier = [v for v in versioned.committed_versions(spark, output) if v < batch_id]
        if earlier and span[0] is not None:
            seen = (spark.read.schema(tables.RATINGS_SCHEMA)
                    .parquet(*(versioned.version_path(output, v) for v in earlier))
                    .where(F.col("received_at").between(span[0], span[1])))
            same = [fresh[c].eqNullSafe(seen[c]) for c in RATING_COLUMNS]
            cond = same[0]
            for c in same[1:]:
                cond = cond & c
            fresh = fresh.join(seen, cond, "left_anti")
        versioned.write_version(fresh, output, batch_id)
        batch.unpersist()

    run_until_caught_up(_ratings(spark, landing, max_files_per_trigger),
                        f"{state_dir}/checkpoint", "append", dedup)


def dedup_ratings_result(spark: SparkSession, state_dir: str) -> DataFrame:
    output = f"{state_dir}/output"
    done = versioned.committed_versions(spark, output)
    if not done:
        return spark.createDataFrame([], tables.RATINGS_SCHEMA)
    return spark.read.schema(tables.RATINGS_SCHEMA).parquet(
        *(versioned.version_path(output, v) for v in done))


# --- Sessions ------------------------------------------------------------------------

def stream_rating_sessions(spark: SparkSession, landing: str, state_dir: str, gap: int = 86_400,
                           max_files_per_trigger: int | None = None) -> None:
    """Group each user's events into sessions without a pause of more than ``gap`` seconds.

    Every micro-batch adds parts of sessions to a changelog, under its batch id, so that a
    replayed batch counts once. Parts of all batches are merged when sessions are read and every
    few batches, so no event is ever too late.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        parts = merged_sessions(session_parts(batch, gap), gap)
        versioned.write_changes(parts, f"{state_dir}/sessions", batch_id, PARTS, lambda rows: merged_sessions(rows.drop("v"), gap))
    run_until_caught_up(_ratings(spark, landing, max_files_per_trigger), f"{state_dir}/checkpoint", "append", add)


def rating_sessions_result(spark: SparkSession, state_dir: str, gap: int = 86_400) -> DataFrame:
    """``user_id, start_ts, end_ts, n, n_movies`` of every session so far."""
    parts = versioned.read_changes(spark, f"{state_dir}/sessions", PARTS).drop("v")
    return merged_sessions(parts, gap).select(
        "user_id", "start_ts", "end_ts", "n", F.size("movies").cast("bigint").alias("n_movies"))
