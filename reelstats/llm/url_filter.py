"""Allows or blocks URLs: by the longest matching rule, or else by a learned model of the URL."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.url_examples import ORDINARY, PLACES, UNWANTED

#: Verdict, host and path of each rule. A rule holds for its host and all subdomains.
RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/"))
GRAM = 4
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def _grams(text: Column, mark: str) -> Column:
    """The runs of GRAM characters, marked so that hosts and paths do not mix."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - (GRAM - 1), F.lit(1)))
    return F.transform(starts, lambda at: F.concat(F.lit(mark), F.substring(text, at, F.lit(GRAM))))


def _with_grams(urls: DataFrame) -> DataFrame:
    return urls.withColumn("grams", F.concat(
        _grams(F.concat(F.lit("."), "host", F.lit(".")), "h"), _grams(F.concat("path", F.lit("$")), "p")))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The examples that the filter learns from by default: `url, blocked`. Every site stands
    at all PLACES, so that only its name tells the classes apart."""
    rows = [(place.format(site), float(blocked)) for sites, blocked in ((ORDINARY, 0), (UNWANTED, 1))
            for site in sites for place in PLACES]
    return spark.createDataFrame(rows, "url string, blocked double").coalesce(1)


def fit_url_model(labelled: DataFrame, features: int = 1 << 14) -> PipelineModel:
    """Logistic regression on hashed character runs of host and path."""
    rows = _with_grams(labelled.select(url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "blocked"))
    return Pipeline(stages=[
        HashingTF(numFeatures=features, binary=True, inputCol="grams", outputCol="features"),
        LogisticRegression(labelCol="blocked", regParam=0.003, standardization=False, maxIter=50, threshold=0.8)]).fit(rows)


def _rule(host: Column, path: Column, rules: tuple) -> Column:
    """The longest rule that fits, as `verdict, rule`; null if none does."""
    ordered = sorted(rules, key=lambda rule: -len(rule[1] + rule[2]))
    fits = [((host == F.lit(of)) | F.endswith(host, F.lit("." + of))) & F.startswith(path, F.lit(start))
            for _, of, start in ordered]
    return F.coalesce(*[F.when(fit, F.struct(F.lit(verdict).alias("verdict"), F.lit(of + start).alias("rule")))
                        for fit, (verdict, of, start) in zip(fits, ordered)])


def filter_urls(pages: DataFrame, model: PipelineModel, rules: tuple = RULES) -> DataFrame:
    """For each row of `pages` (`page_id, url`): `page_id, host, path, rule, verdict`.

    Host and path are empty for a missing url or one without `://`; the model judges such
    pages like any other. Repeated rows are judged alike; other columns are ignored.
    """
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = model.transform(_with_grams(urls)).withColumn("ruled", _rule(F.col("host"), F.col("path"), rules))
    learned = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("ruled.rule").alias("rule"),
                         F.coalesce("ruled.verdict", learned).alias("verdict"))
