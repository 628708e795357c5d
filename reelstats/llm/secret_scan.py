"""Finds secrets such as access tokens in texts, and masks them.

Long strings of letters and digits are candidates, and so is what is assigned to a secret's
name; a random forest removes the false ones by their length, their changes between kinds of
characters, the share of dictionary words in them, the path of the text and the neighbouring
words.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.tables import few_or_many, saved

#: Words that name secrets.
SECRET_WORDS = "token|secret|passw|passphrase|api.?key|access.?key|private.?key|credential|auth(?!ors?\\b)|bearer|pwd"
#: Stands between a secret's name and its value.
_ASSIGNED = (r"(?<=[=:\s\"'])(?<=[=:]>?\s{0,3}(?:(?i:bearer|basic)\s)?[\"']?)"
             rf"(?<=(?i:{SECRET_WORDS})[\w.-]{{0,20}}[\"'\]]{{0,2}}\s{{0,3}}:?[=:]>?\s{{0,3}}(?:(?i:bearer|basic)\s)?[\"']?)")
#: A value between quotes, or one up to the next blank without the punctuation behind it.
_VALUE = (r"(?:(?<=\")[^\"\r\n]{4,}(?=\")|(?<=')[^'\r\n]{4,}(?=')"
          r"|[^\s\"'<>]{3,}[^\s\"'<>,;.)\]}])")
#: All lines of a private key in text form.
KEY_BLOCK = r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY-----[^-]*(?:-----END [A-Z0-9 ]*PRIVATE KEY-----)?"
#: A block, at least 4 characters assigned to a secret's name, or 20 that tokens and keys consist of.
CANDIDATE = (rf"{KEY_BLOCK}|{_ASSIGNED}{_VALUE}"
             r"|(?<![A-Za-z0-9+/_-])(?=[+/_-]{0,4096}[A-Za-z0-9])[A-Za-z0-9+/_-]{20,}")
MASK = "[SECRET]"
CONTEXT = 60
FEATURES = ("length", "digits", "upper", "changes", "kinds", "dictionary", "odd_pairs", "marks", "hexadecimal",
            "path_harmless", "secret_word", "harmless_word", "assigned", "key_block")
#: Words that name harmless strings, other common parts of names, and pairs of letters that words rarely hold.
HARMLESS_WORDS = "commit|sha-?[0-9]|md5|checksum|digest|integrity|uuid|guid|revision|base64|https?:|order|number"
DICTIONARY = ("example|sample|dummy|test|your|here|token|key|password|value|secret|report|index|main|chapter|part|"
              "holiday|photo|with|family|best|way|cook|rice|the|and|for|year|annual|file|page|image|data|user|name|"
              "home|news|blog|post|article|list|view|item|x{4,}")
ODD_PAIRS = "(?i)q[^u\\W\\d_]|[jvxz][bcdfghjklmnpqrstvwxz]|[bcdfghjklmpqrstvwxz][jqxz]|[bcdfgkmptw][bdfgkvw]|[a-z]w[bcdfgjklmpqtvxz]"
HARMLESS_PATHS = r"test|doc|readme|example|lock|sums?$|\.log|asset"
#: More masked documents than this are joined by a shuffle.
MAX_BROADCAST_MASKS = 100_000


def _with_features(found: DataFrame) -> DataFrame:
    """Adds FEATURES to rows with `path, before, value, after`."""
    value, size = F.col("value"), F.length("value")
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / size
    last = F.lower(F.substring(F.col("before"), -CONTEXT, CONTEXT))
    return found.withColumns({
        "length": F.least(size, F.lit(200)).cast("double"), "digits": share("[0-9]"), "upper": share("[A-Z]"),
        "changes": share("(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]"),
        "kinds": F.size(F.array_distinct(F.split(F.substring(value, 1, 64), ""))) / F.least(size, F.lit(64)),
        "dictionary": 1 - F.length(F.regexp_replace(F.lower(value), DICTIONARY, "")) / size,
        "odd_pairs": share(ODD_PAIRS), "marks": share("[^A-Za-z0-9+/_-]"),
        "hexadecimal": value.rlike("^[0-9a-fA-F]+$").cast("double"),
        "path_harmless": F.coalesce(F.lower("path").rlike(HARMLESS_PATHS).cast("double"), F.lit(0.0)),
        "secret_word": F.substring(last, -24, 24).rlike(SECRET_WORDS).cast("double"),
        "harmless_word": F.substring(last, -24, 24).rlike(HARMLESS_WORDS).cast("double"),
        "assigned": last.rlike("[=:]\\s*[\"']?$").cast("double"),
        "key_block": value.startswith("-----BEGIN ").cast("double")})


def fit_secret_filter(findings: DataFrame, trees: int = 30, depth: int = 6) -> PipelineModel:
    """Learns from labelled findings: `path, before, value, after, label`."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        RandomForestClassifier(labelCol="label", numTrees=trees, maxDepth=depth, featureSubsetStrategy="all",
                               subsamplingRate=0.7, seed=3)]).fit(_with_features(findings))


def _candidates(docs: DataFrame, key: str, text: str, path: str) -> DataFrame:
    """One row for each candidate: `key, path, ordinal, before, value, after`."""
    rows = docs.where(F.col(text).rlike(CANDIDATE)).select(
        F.col(key).alias("key"), F.col(path).cast("string").alias("path"),
        F.regexp_extract_all(F.col(text), F.lit(CANDIDATE), F.lit(0)).alias("values"),
        F.transform(F.split(F.col(text), CANDIDATE, -1), lambda part: F.struct(
            F.substring(part, -CONTEXT, CONTEXT).alias("end"), F.substring(part, 1, CONTEXT).alias("start"))).alias("parts"))
    size = F.size("values")
    found = F.arrays_zip(F.col("values").alias("value"), F.slice("parts", F.lit(1), size).alias("left"),
                         F.slice("parts", F.lit(2), size).alias("right"))
    return rows.select("key", "path", F.posexplode(found).alias("ordinal", "found")).select(
        "key", "path", "ordinal", F.col("found.left.end").alias("before"), "found.value", F.col("found.right.start").alias("after"))


def _scored(docs: DataFrame, model: PipelineModel, key: str, text: str, path: str) -> DataFrame:
    return model.transform(_with_features(_candidates(docs, key, text, path))).withColumn(
        "score", vector_to_array("probability")[1])


def scan_secrets(docs: DataFrame, model: PipelineModel, key: str = "doc_id", text: str = "text",
                 path: str = "source") -> DataFrame:
    """One row for each candidate of each row of `docs`: `key, ordinal, length, value_sha256,
    score, is_secret`.

    `ordinal` counts a text's candidates from 0; the string itself is not returned. Texts
    without candidates, and missing ones, have no rows; a missing path says nothing. Repeated
    rows are reported each; other columns are ignored.
    """
    return _scored(docs, model, key, text, path).select(
        F.col("key").alias(key), "ordinal", F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256"),
        "score", (F.col("score") >= 0.5).alias("is_secret"))


def mask_secrets(docs: DataFrame, model: PipelineModel, text: str = "text", path: str = "source") -> DataFrame:
    """`docs` with the same rows and columns, each found secret replaced by MASK.

    A string found to be a secret somewhere in a document is masked wherever it is a candidate there.
    Findings belong to a text, not to an id, so that documents without an id are masked too.
    """
    digest = F.sha2(F.col(text), 256)
    found = _scored(docs.select(digest.alias("_digest"), text, path), model, "_digest", text, path).where("score >= 0.5").groupBy("key").agg(F.collect_set("value").alias("values"))
    found = few_or_many(saved(found.select(F.col("key").alias("_masked_key"), F.col("values").alias("_masked")), "secrets"), MAX_BROADCAST_MASKS)
    values = F.regexp_extract_all(F.col(text), F.lit(CANDIDATE), F.lit(0))
    parts = F.split(F.col(text), CANDIDATE, -1)
    shown = lambda value, part: F.concat(F.when(F.array_contains("_masked", value), MASK).otherwise(value), part)
    masked = F.concat(parts[0], F.array_join(F.zip_with(values, F.slice(parts, F.lit(2), F.size(values)), shown), ""))
    return docs.join(found, digest == F.col("_masked_key"), "left").withColumn(
        text, F.when(F.col("_masked").isNull(), F.col(text)).otherwise(masked)).select(*docs.columns)
