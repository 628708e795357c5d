"""Approximate aggregates with stated error bounds and bounded memory.

* Distinct raters per movie: HLL sketches, which stay small for movies with few raters.
* Distinct raters per genre: one mergeable HLL sketch per movie, unioned per
  genre, so ratings are never fanned out to genres.
* Star quantiles per movie: one count per star, which makes them exact.
* Frequent words: a Misra-Gries summary of at most ``counters`` words per
  task, merged by summing (a mergeable summary: Agarwal et al., "Mergeable
  Summaries", PODS 2012).  Each estimate is below the exact count by at most
  N / (counters + 1), where N is the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.operators.movies import explode_genres
from reelstats.operators.ratings import valid_ratings


def approx_distinct_raters_per_movie(ratings: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """``movie_id, raters``: estimated distinct users per movie, at least 1."""
    raters = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k))
    return (valid_ratings(ratings).groupBy("movie_id")
            .agg(F.greatest(raters, F.lit(1)).cast("bigint").alias("raters")))


def approx_distinct_raters_per_genre(ratings: DataFrame, movies: DataFrame,
                                     lg_config_k: int = 14) -> DataFrame:
    """``genre, raters``: estimated distinct users per genre of catalogue movies.

    Sketches are built per movie (with a map-side partial step), joined to
    the genres of the movie and unioned per genre; the relative standard
    error is about 1.04 / sqrt(2^lg_config_k).
    """
    sketches = (valid_ratings(ratings).groupBy("movie_id")
                .agg(F.hll_sketch_agg("user_id", lg_config_k).alias("sketch")))
    return (sketches.join(explode_genres(movies), "movie_id")
            .groupBy("genre")
            .agg(F.hll_union_agg("sketch", True).alias("sketch"))
            .select("genre", F.greatest(F.hll_sketch_estimate("sketch"), F.lit(1))
                    .cast("bigint").alias("raters")))


def approx_rating_quantiles(ratings: DataFrame) -> DataFrame:
    """``movie_id, n, median, p90``: the smallest star that so many of the movie's ratings
    do not exceed."""
    up_to = [F.count_if(F.col("rating") <= star).alias(f"up_to_{star}") for star in range(1, 5)]

    def quantile(percent: int) -> Column:
        reached = [F.when(100 * F.col(f"up_to_{star}") >= percent * F.col("n"), star)
                   for star in range(1, 5)]
        return F.coalesce(*reached, F.lit(5))
    return (valid_ratings(ratings).groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), *up_to)
            .select("movie_id", "n", quantile(50).alias("median"), quantile(90).alias("p90")))


def _misra_gries(counters: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch["word"].value_counts()
            summary = counts if summary.empty else summary.add(counts, fill_value=0)
            if len(summary) > counters:
                # Subtract the (counters+1)-th largest count from the larger ones. Words left
                # at 0 stay, so that equally frequent words do not empty the summary.
                largest = summary.nlargest(counters + 1)
                summary = largest.iloc[:-1] - largest.iloc[-1]
        yield pd.DataFrame({"word": summary.index.astype(str),
                            "n_est": summary.to_numpy(dtype="int64")})
    return summarise


def heavy_hitters(words: DataFrame, counters: int = 2000) -> DataFrame:
    """``word, n_est`` from a one-column frame of words, via Misra-Gries summaries.

    Every task keeps at most ``counters`` words (plus one Arrow batch) in
    memory; only those summaries are shuffled.
    """
    partial = words.select(F.col(words.columns[0]).alias("word")).mapInPandas(
        _misra_gries(counters), "word string, n_est long")
    return partial.groupBy("word").agg(F.sum("n_est").alias("n_est"))


def approx_top_words(words: DataFrame, k: int = 100) -> DataFrame:
    """``word, n_est``: the k words with the greatest estimated count, or all if there are fewer."""
    return heavy_hitters(words, max(2000, 20 * k)).orderBy(F.desc("n_est"), F.asc("word")).limit(k)
