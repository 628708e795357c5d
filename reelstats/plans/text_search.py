"""Ranked search in text files through a written index.

The index is two tables: ``postings`` (``word, path, n, length``), sorted by word so that a search
reads only the row groups of its words, and ``totals`` with the number of files and their mean
length. A frequent word's postings are spread over several files and tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.text import words
from reelstats.operators.rankings import top_k_per_group
from reelstats.operators.words import document_word_counts
from reelstats.session import scratch_path
from reelstats.sources import tables
from reelstats.sources.sinks import path_exists

SEARCHES = ("love story", "Dark winter NIGHT", "the song of a lost city", "café", "ночь", "big red heart 1100")
#: How soon repeated words stop to matter, and how much long files are marked down.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def write_index(lines: DataFrame, index_path: str) -> None:
    """Index files given as lines (``path, line``); files without words are left out."""
    spark = lines.sparkSession
    if path_exists(spark, index_path):
        raise FileExistsError(f"output folder {index_path} already exists")
    counts_path = scratch_path(spark, "word-counts")
    document_word_counts(lines).write.parquet(counts_path)
    counts = spark.read.parquet(counts_path)
    lengths = counts.groupBy("path").agg(F.sum("n").alias("length"))
    (counts.join(lengths, "path").repartitionByRange("word", "path").sortWithinPartitions("word", "path")
     .select("word", "path", "n", "length").write.parquet(f"{index_path}/postings"))
    lengths.agg(F.count("*").alias("files"), F.avg("length").alias("mean_length")).write.parquet(f"{index_path}/totals")


def search(spark: SparkSession, index_path: str, searches: Sequence[str], k: int = 10) -> DataFrame:
    """``search, rank, path, score``: for each search the k files that match it best, from the index alone.

    A word counts for more the fewer files have it, the more often a file has it, and the shorter the
    file is. Case, order and repetition of a search's words do not matter. Ties go to the lower path.
    """
    asked = spark.createDataFrame([(text,) for text in dict.fromkeys(searches)], "search string").select(
        "search", F.explode(F.array_distinct(words(F.col("search")))).alias("word"))
    known = [row["word"] for row in asked.select("word").distinct().collect()]
    postings = spark.read.parquet(f"{index_path}/postings").where(F.col("word").isin(known))
    files_with = postings.groupBy("word").agg(F.count("*").alias("d"))
    totals = spark.read.parquet(f"{index_path}/totals")
    weight = F.log(1 + (F.col("files") - F.col("d") + 0.5) / (F.col("d") + 0.5))
    size = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.col("mean_length"))
    words_asked = F.broadcast(asked.join(files_with, "word").join(F.broadcast(totals)))
    scores = postings.join(words_asked, "word").groupBy("search", "path").agg(
        F.round(F.sum(weight * (SATURATION + 1) * F.col("n") / (F.col("n") + size)), 12).alias("score"))
    return top_k_per_group(scores, ["search"], k, [F.desc("score"), F.asc("path")]).select("search", "rank", "path", "score")


def run_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    index = scratch_path(spark, "text-index")
    write_index(tables.lines(spark, data_dir, "text_lines"), index)
    return search(spark, index, SEARCHES)
