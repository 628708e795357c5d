"""Each operation applied to the whole of its table in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import (decontamination, line_quality, packing, pieces, secret_examples, secret_scan, similar_documents,
                           token_counts, token_pairs, toxicity, url_filter, warc)
from reelstats.llm.tables import documents
from reelstats.llm.token_ids import tokenizer_file
from reelstats.session import scratch_path


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    docs = documents(spark, folder)
    return toxicity.toxicity_scores(docs, toxicity.fit_toxicity(docs, _labels(spark, folder)))


def quality_rules_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    docs = documents(spark, folder)
    return line_quality.quality_verdicts(docs, line_quality.QualityRules(line_quality.fit_lines(docs, _labels(spark, folder))[0]))


def verdicts_on_urls(spark: SparkSession, folder: str) -> DataFrame:
    model = url_filter.fit_url_model(url_filter.labelled_urls(spark))
    return url_filter.filter_urls(spark.read.parquet(f"{folder}/pages.parquet"), model)


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    model = secret_scan.fit_secret_filter(secret_examples.labelled_findings(spark))
    return secret_scan.scan_secrets(documents(spark, folder), model)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    return warc.archive_and_read(spark.read.parquet(f"{folder}/pages.parquet"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    return packing.pack_documents(documents(spark, folder), tokenizer_file("word_bpe_49k.json"))


def tokens_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Starts with an empty table of counts; a job that keeps its table passes its own folder."""
    return token_counts.token_counts(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"),
                                     scratch_path(spark, "token-counts"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    return decontamination.find_benchmark_passages(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    docs = documents(spark, folder)
    return line_quality.quality_scores(docs, *line_quality.fit_lines(docs, _labels(spark, folder)))


def groups_of_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    return similar_documents.similar_document_groups(documents(spark, folder))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the ids of each text and of what they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = pieces.encode_documents(documents(spark, folder), model).select("doc_id", "ids")
    return pieces.decode_documents(encoded, model).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    return token_pairs.aligned_tokens(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
