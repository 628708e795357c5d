"""Token counts per document, kept in a table so that no content is tokenized twice."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from pathlib import Path

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.tables import saved
from reelstats.llm.token_ids import spaced_token_counts

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens bigint"


def _encode(path: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = spaced_token_counts(path)
        for batch in batches:
            yield pd.DataFrame({"digest": batch["digest"], "n_tokens": [counts.of(text) for text in batch["text"]]})

    return run


def _stored(docs: DataFrame, cache_dir: str, version: str) -> DataFrame:
    """The counts stored for one tokenizer; parallel runs may have stored some of them twice."""
    try:
        table = docs.sparkSession.read.schema(CACHE_SCHEMA).parquet(cache_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        table = docs.sparkSession.createDataFrame([], CACHE_SCHEMA)
    return table.where(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def token_counts(docs: DataFrame, tokenizer: str, cache_dir: str, key: str = "doc_id",
                 text: str = "text", limit: int = 512) -> DataFrame:
    """For each row of `docs`: `key, n_bytes, n_tokens, over_limit`.

    `tokenizer` is the path of a byte-level tokenizer file that every worker can read.
    Counts are looked up in the table at `cache_dir` by the SHA-256 of the content and of the
    tokenizer file; only distinct contents without an entry are tokenized, and their counts
    are appended. A missing text counts as an empty one. Repeated rows and null keys are
    returned as they come; other columns are ignored.
    """
    version = hashlib.sha256(Path(tokenizer).read_bytes()).hexdigest()
    content = F.coalesce(F.col(text), F.lit(""))
    docs = docs.select(F.col(key).alias("key"), content.alias("text"), F.unhex(F.sha2(content, 256)).alias("digest"))
    rows = saved(docs.select("key", F.octet_length("text").cast("bigint").alias("n_bytes"), "digest"), "digests")
    misses = docs.select("digest", "text")
    known = _stored(docs, cache_dir, version)
    if not known.isEmpty():
        misses = misses.join(known, "digest", "left_anti")
    misses.dropDuplicates(["digest"]).mapInPandas(_encode(tokenizer), "digest binary, n_tokens bigint").select(
        F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache_dir)
    return rows.join(_stored(docs, cache_dir, version), "digest").select(
        F.col("key").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
