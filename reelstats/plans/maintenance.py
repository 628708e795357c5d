"""Incremental and table-writing jobs: merges, ingestion, partitioned writes.

Every job keeps its state below a folder it is given (on a cluster, below
the session's checkpoint folder or another shared location) and can be
stopped at any point and run again: data versions are written before the
ledger entry that commits them, and a rerun rewrites any uncommitted
version.

The ``run_*`` functions run a job on the tables of a data folder with
fresh state below the checkpoint folder and return the resulting table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.operators import movies as movie_ops
from reelstats.operators import ratings as rating_ops
from reelstats.session import scratch_path
from reelstats.sources import lines as parse
from reelstats.sources import tables, versioned

# ---------------------------------------------------------------------------
# Daily merge of per-movie running totals.

TOTALS_SCHEMA = "day date, version int, movie_id bigint, n bigint, total bigint"
DAYS_SCHEMA = "day date, version int, arrived bigint"


def merge_daily_totals(spark: SparkSession, ratings: DataFrame, state_dir: str,
                       max_days_per_commit: int | None = None,
                       days: list[dt.date] | None = None) -> int:
    """Merge the UTC days of ``received_at`` with new rows into the running
    per-movie totals, in day order.  Returns the number of days merged.

    The ledger remembers how many rows of each day have been merged.  A day
    that has more rows now, such as one merged before it was over, is summed
    again and replaces its earlier totals, so nothing is lost or counted
    twice.  ``days`` limits the run to some days; by default every day counts,
    found from a scan of the ``received_at`` column alone.  Each commit reads
    its days through a ``received_at`` range filter that reaches the Parquet
    scan.  Days are merged ``max_days_per_commit`` at a time (all in one
    commit by default); a commit writes its days' totals first and its ledger
    entry last.
    """
    totals_root, days_root = f"{state_dir}/totals", f"{state_dir}/days"
    done = versioned.committed_versions(spark, days_root)
    ledger = versioned.read_versions(spark, days_root, done, DAYS_SCHEMA)
    merged = {r.day: r.arrived for r in ledger.groupBy("day").agg(F.max("arrived").alias("arrived")).collect()}
    day_of = rating_ops.utc_date_of(F.col("received_at"))
    present = ratings.groupBy(day_of.alias("day")).agg(F.count(F.lit(1)).alias("arrived")).where(F.col("day").isNotNull())
    arrived = {r.day: r.arrived for r in present.collect()}
    pending = sorted(day for day, rows in arrived.items()
                     if rows > merged.get(day, 0) and (days is None or day in days))
    step = max_days_per_commit or max(len(pending), 1)
    version = done[-1] if done else 0
    for start in range(0, len(pending), step):
        chunk = pending[start:start + step]
        version += 1
        lo = dt.datetime.combine(chunk[0], dt.time(), dt.timezone.utc)
        hi = dt.datetime.combine(chunk[-1] + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
        totals = (rating_ops.valid_ratings(ratings)
                  .where((F.col("received_at") >= F.lit(lo)) & (F.col("received_at") < F.lit(hi)))
                  .where(day_of.isin(chunk))
                  .groupBy(day_of.alias("day"), F.lit(version).alias("version"), "movie_id")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").cast("bigint").alias("total")))
        versioned.write_version(totals, totals_root, version)
        versioned.write_version(spark.createDataFrame([(d, version, arrived[d]) for d in chunk], DAYS_SCHEMA),
                                days_root, version)
    return len(pending)


def running_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """``movie_id, n, total, avg_rating`` over the latest totals of every merged day."""
    done = versioned.committed_versions(spark, f"{state_dir}/days")
    latest = (versioned.read_versions(spark, f"{state_dir}/days", done, DAYS_SCHEMA)
              .groupBy("day").agg(F.max("version").alias("version")))
    return (versioned.read_versions(spark, f"{state_dir}/totals", done, TOTALS_SCHEMA)
            .join(latest, ["day", "version"]).groupBy("movie_id")
            .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
            .withColumn("avg_rating", F.col("total") / F.col("n")))


def run_incremental_movie_stats_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    state = scratch_path(spark, "daily-totals")
    merge_daily_totals(spark, tables.ratings(spark, data_dir), state)
    return running_totals(spark, state)


# ---------------------------------------------------------------------------
# Clean ratings, partitioned by event month.

MONTHLY_SCHEMA = T.StructType(tables.RATINGS_SCHEMA.fields + [T.StructField("month", T.DateType())])


def write_ratings_by_month(ratings: DataFrame, table_path: str,
                           max_records_per_file: int = 5_000_000) -> None:
    """Write clean ratings partitioned by ``month`` (NULL months in their own
    folder); months present in ``ratings`` replace their folders, other
    months stay as they are.

    Exact copies are removed by a hash aggregate that combines copies
    map-side, so even a row copied very many times costs one row per task
    in the shuffle.  The rows are then gathered by month, large months split
    and small ones put together by adaptive execution, so that each month
    gets few files.
    """
    monthly = (rating_ops.with_month(rating_ops.clean_ratings(ratings))
               .hint("rebalance", "month").sortWithinPartitions("month"))
    (monthly.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", max_records_per_file)
     .partitionBy("month").parquet(table_path))


def read_ratings_by_month(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(MONTHLY_SCHEMA).parquet(table_path)


def run_write_ratings_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    path = scratch_path(spark, "ratings-by-month")
    write_ratings_by_month(tables.ratings(spark, data_dir), path)
    return read_ratings_by_month(spark, path)


def write_clean_ratings(ratings: DataFrame, table_path: str) -> None:
    """Write the clean ratings table (valid stars, exact repeats once)."""
    rating_ops.clean_ratings(ratings).write.mode("errorifexists").parquet(table_path)


def run_clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    path = scratch_path(spark, "clean-ratings")
    write_clean_ratings(tables.ratings(spark, data_dir), path)
    return spark.read.schema(tables.RATINGS_SCHEMA).parquet(path)


# ---------------------------------------------------------------------------
# Ingestion of landed rating files, once per path.

LEDGER_SCHEMA = T.StructType([T.StructField("path", T.StringType()),
                              T.StructField("landed_at", T.TimestampType())])
INGESTED_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()), T.StructField("user_id", T.IntegerType()),
    T.StructField("movie_id", T.IntegerType()), T.StructField("rating", T.IntegerType()),
    T.StructField("ts", T.LongType()), T.StructField("reason", T.StringType()),
])


def ingest_rating_files(spark: SparkSession, landed: DataFrame, state_dir: str,
                        batch: int | None = None) -> int | None:
    """Ingest every landed path not yet in the ledger; returns the batch number or None.

    ``landed`` holds ``path, line_no, line, landed_at``.  A path that landed
    several times is taken once, from its earliest copy; a path already in
    the ledger is skipped.  Valid rows and rejects (with their reason) are
    written in one pass to ``batches/v=<n>/status=valid|rejected``; the
    ledger entry ``ledger/v=<n>`` listing the paths and their ``landed_at``
    commits the batch.

    A stream numbers its batches itself and hands over each line once.  With
    ``batch``, further lines of a copy that an earlier batch began are
    therefore taken too, and running a batch again replaces it.
    """
    batches_root, ledger_root = f"{state_dir}/batches", f"{state_dir}/ledger"
    done = versioned.committed_versions(spark, ledger_root)
    if batch is None:
        batch = (done[-1] if done else 0) + 1
        seen = versioned.read_versions(spark, ledger_root, done, LEDGER_SCHEMA)
        fresh = landed.join(seen.select("path"), "path", "left_anti")
    else:
        earlier = [v for v in done if v < batch]
        begun = versioned.read_versions(spark, ledger_root, earlier, LEDGER_SCHEMA).distinct()
        fresh = (landed.join(begun.withColumnRenamed("landed_at", "begun_at"), "path", "left")
                 .where(F.col("begun_at").isNull() | (F.col("begun_at") == F.col("landed_at")))
                 .drop("begun_at"))
    parsed = parse.with_status(parse.parse_rating_lines(parse.earliest_copies(fresh)))
    versioned.write_version(parsed, batches_root, batch, partition_by=["status"])
    copies = (versioned.read_version(spark, batches_root, batch, LEDGER_SCHEMA)
              .select("path", "landed_at").distinct())
    if copies.isEmpty():
        return None
    versioned.write_version(copies, ledger_root, batch)
    return batch


def _ingested(spark: SparkSession, state_dir: str, status: str) -> DataFrame:
    done = versioned.committed_versions(spark, f"{state_dir}/ledger")
    if not done:
        return spark.createDataFrame([], INGESTED_SCHEMA)
    paths = [f"{versioned.version_path(state_dir + '/batches', v)}/status={status}" for v in done]
    existing = [p for p in paths if versioned.exists(spark, p)]
    if not existing:
        return spark.createDataFrame([], INGESTED_SCHEMA)
    return spark.read.schema(INGESTED_SCHEMA).parquet(*existing)


def ingested_ratings(spark: SparkSession, state_dir: str) -> DataFrame:
    """``path, line_no, user_id, movie_id, rating, ts`` of every committed batch."""
    return _ingested(spark, state_dir, "valid").select(
        "path", "line_no", "user_id", "movie_id", "rating", "ts")


def quarantined_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    """``path, line_no, line, reason`` of every rejected line of committed batches."""
    return _ingested(spark, state_dir, "rejected").select("path", "line_no", "line", "reason")


def run_ingest_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    state = scratch_path(spark, "rating-ingest")
    ingest_rating_files(spark, tables.lines(spark, data_dir, "rating_lines"), state)
    return ingested_ratings(spark, state)


# ---------------------------------------------------------------------------
# Profiles and catalogue from landed files.

def load_user_profiles(lines: DataFrame, table_path: str, rejects_path: str) -> None:
    """Write one profile per user (its last valid line) and quarantine malformed lines."""
    parsed = parse.parse_user_lines(lines)
    parse.last_entry_per_key(parsed, "user_id", "gender", "age", "occupation", "zip") \
        .write.mode("errorifexists").parquet(table_path)
    parse.rejects(parsed).write.mode("errorifexists").parquet(rejects_path)


def load_movie_catalog(lines: DataFrame, table_path: str, rejects_path: str) -> None:
    """Write one catalogue row per movie id (its last valid line) and quarantine malformed lines."""
    parsed = parse.parse_movie_lines(lines)
    parse.last_entry_per_key(parsed, "movie_id", "raw_title", "raw_genres") \
        .write.mode("errorifexists").parquet(table_path)
    parse.rejects(parsed).write.mode("errorifexists").parquet(rejects_path)


def run_load_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    path = scratch_path(spark, "user-profiles")
    load_user_profiles(tables.lines(spark, data_dir, "user_lines"), path, path + "-rejects")
    return spark.read.parquet(path)


def run_load_movie_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    path = scratch_path(spark, "movie-catalog")
    load_movie_catalog(tables.lines(spark, data_dir, "movie_lines"), path, path + "-rejects")
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# Current rating of every user and movie.

CURRENT_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.IntegerType()), T.StructField("ts", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])
#: Events that one task sorts, about, when a large table is read.
PART_ROWS = 1_000_000


def merge_current_ratings(spark: SparkSession, events: DataFrame, table_root: str,
                          version: int | None = None) -> int:
    """Merge rating events into the current-ratings table; returns the new version.

    Each version holds the latest of the new events of every user and movie,
    and readers pick the latest of all versions.  The winner is a maximum
    (greatest ts, NULL oldest; then received_at; then star), so merging events
    again, in any order or batching, leaves the same rows.  A caller that may
    repeat a merge after a stop names its ``version``.
    """
    if version is None:
        newest = versioned.newest_version(spark, f"{table_root}/changes")
        version = 0 if newest is None else newest + 1
    incoming = rating_ops.latest_events(events.select(*rating_ops.RATING_COLUMNS))
    versioned.write_changes(incoming, table_root, version, CURRENT_SCHEMA,
                            lambda rows: rating_ops.latest_events(rows.drop("v")))
    return version


def current_ratings_table(spark: SparkSession, table_root: str) -> DataFrame:
    """``user_id, movie_id, rating, ts`` of the latest event of every user and movie."""
    events = versioned.read_changes(spark, table_root, CURRENT_SCHEMA).drop("v")
    parts = -(-events.count() // PART_ROWS)
    if parts > int(spark.conf.get("spark.sql.shuffle.partitions")):
        events = events.repartition(parts, "user_id", "movie_id")
    return rating_ops.latest_events(events).drop("received_at")


def run_upsert_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "current-ratings")
    merge_current_ratings(spark, tables.ratings(spark, data_dir), root)
    return current_ratings_table(spark, root)


# ---------------------------------------------------------------------------
# Wide table of valid ratings with profile, title, year and genres.

def enriched_ratings(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Valid ratings of known users and catalogue movies with profile, title,
    year and genre list (order of first appearance)."""
    movie_info = movie_ops.clean_titles(movies).join(movie_ops.genre_lists(movies), "movie_id")
    return (rating_ops.valid_ratings(ratings)
            .join(users.select("user_id", "gender", "age", "occupation", "zip"), "user_id")
            .join(movie_info, "movie_id")
            .select(*rating_ops.RATING_COLUMNS, "gender", "age", "occupation", "zip",
                    "title", "year", "genres"))


def write_enriched_ratings(ratings: DataFrame, users: DataFrame, movies: DataFrame,
                           table_path: str) -> None:
    enriched_ratings(ratings, users, movies).write.mode("errorifexists").parquet(table_path)


def run_enriched_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    path = scratch_path(spark, "enriched-ratings")
    write_enriched_ratings(tables.ratings(spark, data_dir), tables.users(spark, data_dir),
                           tables.movies(spark, data_dir), path)
    return spark.read.parquet(path)
