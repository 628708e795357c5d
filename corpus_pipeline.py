"""From crawled documents to packed training sequences.

Each stage takes the documents that its predecessor kept and returns documents with the same
columns; the last one returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.decontamination import find_benchmark_passages
from reelstats.llm.line_quality import QualityRules, fit_lines, keep_good_documents
from reelstats.llm.packing import pack_documents
from reelstats.llm.secret_examples import labelled_findings
from reelstats.llm.secret_scan import fit_secret_filter, mask_secrets
from reelstats.llm.similar_documents import keep_one_of_each_group
from reelstats.llm.tables import documents, saved, without
from reelstats.llm.token_ids import tokenizer_file


def drop_bad_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out what the quality rules reject. They learn from the labelled documents of the
    folder, not from `docs`, so that they are the same wherever the stage runs."""
    crf, _ = fit_lines(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return keep_good_documents(docs, QualityRules(crf))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares 80 % of its five-word shingles."""
    return keep_one_of_each_group(docs, words=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that hold a benchmark item. They are told apart by their texts, so
    that those without an id are left out too."""
    digest = "text_sha256"
    while digest in docs.columns:
        digest += "_"
    keyed = docs.withColumn(digest, F.sha2("text", 256))
    found = find_benchmark_passages(keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), key=digest)
    return without(keyed, found.select(digest), digest).drop(digest)


def mask_found_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps every document and masks the secrets in it."""
    return mask_secrets(docs, fit_secret_filter(labelled_findings(spark)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_bad_documents),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", mask_found_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents, each written before the next one reads it."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
