"""Approximate reports checked against exact counts within their error bounds."""

import pytest
from pyspark.sql import functions as F

from reelstats.functions.text import words
from reelstats.operators import approx
from reelstats.plans import approx_reports

from .conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


def _valid(spark, folder):
    return spark.read.parquet(f"{data_dir(folder)}/ratings.parquet").where(
        F.col("rating").between(1, 5))


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_raters_per_movie_within_bounds(spark, folder):
    est = approx_reports.approx_distinct_raters_per_movie(spark, data_dir(folder))
    exact = _valid(spark, folder).groupBy("movie_id").agg(
        F.count_distinct("user_id").alias("exact"))
    both = exact.join(est, "movie_id", "full").toPandas()
    assert both["raters"].notna().all() and both["exact"].notna().all()
    assert (both["raters"] >= 1).all()
    ok = (both["raters"] - both["exact"]).abs() <= (0.05 * both["exact"]).clip(lower=2)
    assert ok.mean() >= 0.95


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_raters_per_genre_within_five_percent(spark, folder):
    path = data_dir(folder)
    est = approx_reports.approx_distinct_raters_per_genre(spark, path)
    movies = spark.read.parquet(f"{path}/movies.parquet")
    genres = movies.select("movie_id", F.explode(F.array_distinct(F.filter(
        F.split("raw_genres", "[|]"), lambda g: g != ""))).alias("genre"))
    exact = (_valid(spark, folder).join(genres, "movie_id")
             .groupBy("genre").agg(F.count_distinct("user_id").alias("exact")))
    both = exact.join(est, "genre", "full").toPandas()
    assert both["raters"].notna().all() and both["exact"].notna().all()
    assert ((both["raters"] - both["exact"]).abs() <= 0.05 * both["exact"]).all()


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_have_bounded_rank_error(spark, folder):
    q = approx_reports.approx_rating_quantiles_per_movie(spark, data_dir(folder))
    per_star = _valid(spark, folder).groupBy("movie_id", "rating").count().toPandas()
    est = q.toPandas().set_index("movie_id")
    total = per_star.groupby("movie_id")["count"].sum()
    assert set(est.index) == set(total.index)
    assert (est["n"] == total.reindex(est.index)).all()
    for movie_id, stars in per_star.groupby("movie_id"):
        n = total[movie_id]
        for col, qq in (("median", 0.5), ("p90", 0.9)):
            v = est.loc[movie_id, col]
            assert v in set(stars["rating"])
            below = stars.loc[stars["rating"] < v, "count"].sum()
            at_or_below = stars.loc[stars["rating"] <= v, "count"].sum()
            assert below <= (qq + 0.01) * n and at_or_below >= (qq - 0.01) * n


def _check_top_words(spark, top, word_frame, k, tolerance, slack):
    exact = word_frame.groupBy("word").count().toPandas().set_index("word")["count"]
    n_words = exact.sum()
    c = exact.sort_values(ascending=False).iloc[min(k, len(exact)) - 1]
    got = top.toPandas().set_index("word")["n_est"]
    assert len(got) == min(k, len(exact))
    assert ((got - exact.reindex(got.index)).abs() <= tolerance * n_words).all()
    must = exact[exact >= c + slack * n_words].index
    assert set(must) <= set(got.index)
    assert (exact.reindex(got.index) >= c - slack * n_words).all()


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_text_words_within_bounds(spark, folder):
    path = data_dir(folder)
    lines = spark.read.parquet(f"{path}/text_lines.parquet")
    word_frame = lines.select(F.explode(words(F.col("line"))).alias("word"))
    top = approx_reports.approx_top_text_words(spark, path)
    _check_top_words(spark, top, word_frame, 100, 0.001, 0.002)


def test_small_summaries_still_bound_the_error(spark):
    # Few counters force many summary reductions; the bound is N / (counters + 1).
    lines = spark.read.parquet(f"{data_dir('sf0.01')}/text_lines.parquet").repartition(4)
    word_frame = lines.select(F.explode(words(F.col("line"))).alias("word"))
    counters = 200
    est = approx.heavy_hitters(word_frame, counters).toPandas().set_index("word")["n_est"]
    exact = word_frame.groupBy("word").count().toPandas().set_index("word")["count"]
    bound = exact.sum() / (counters + 1)
    diff = exact.reindex(est.index) - est
    assert (diff >= 0).all() and (diff <= bound).all()
    missing = exact[~exact.index.isin(est.index)]
    assert (missing <= bound).all()


def test_heavy_hitters_on_made_up_words(spark):
    rows = [("a",)] * 500 + [("b",)] * 300 + [(f"w{i}",) for i in range(400)]
    frame = spark.createDataFrame(rows, "word string").repartition(3)
    est = dict(approx.heavy_hitters(frame, counters=10).collect())
    n = len(rows)
    assert 500 - n / 11 <= est["a"] <= 500
    assert 300 - n / 11 <= est["b"] <= 300


def test_top_words_of_a_flat_vocabulary_are_k(spark):
    flat = spark.range(5000).selectExpr("concat('w', id) AS word").coalesce(1)
    assert approx.approx_top_words(flat, k=100).count() == 100
    assert approx.approx_top_words(flat, k=3000).count() == 3000
