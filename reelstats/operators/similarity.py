"""Movies that are rated alike by the people who know both.

All pairs of movies with common raters count, also those of people who rated very many. The
catalogue is cut into tiles of TILE movies and the users into parts. The ratings of a tile by a
part of the users are packed into one row of arrays. A task takes two groups of GROUP tiles. One
pair of tiles after the other, it adds up the sums that a correlation needs, part by part, in arrays
with one entry for each pair of movies. So pairs of ratings never leave the task, its memory hardly
grows with the ratings, and a rating is sent to as many tasks as there are groups.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.factorization import numbered
from reelstats.operators.joins import broadcast_if_small
from reelstats.operators.rankings import top_k_per_group
from reelstats.session import scratch_path

TILE = 2048
#: Ratings that a task takes about, that are packed into one row about, and pairs of ratings that
#: a task expands at a time.
TASK_RATINGS, PART_RATINGS, CHUNK = 64_000_000, 250_000, 1 << 21
#: Tiles in a group, and ratings in it at most. Small catalogues and tiles with more ratings stay ungrouped: the
#: first for enough tasks, the second for their memory. A larger group has more pairs to sort in one task.
GROUP, GROUP_RATINGS = 2, 1_000_000
#: Pairs of movies that a task returns at a time.
BATCH = 1 << 16
SUMS = ("n", "x", "y", "xx", "yy", "xy")
PACKED = {"users": np.int64, "counts": np.int32, "movies": np.int16, "stars": np.int16}
#: Stands for a missing user.
NOBODY = -(2**63)


class Packed(NamedTuple):
    """Ratings of one tile: the users in order, how many movies each rated, and these with their stars."""

    users: np.ndarray
    counts: np.ndarray
    movies: np.ndarray
    stars: np.ndarray


def packed(user: np.ndarray, movie: np.ndarray, star: np.ndarray) -> Packed:
    order = np.lexsort((movie, user))
    users, counts = np.unique(user[order], return_counts=True)
    return Packed(*(column.astype(kind) for column, kind in zip((users, counts, movie[order], star[order]), PACKED.values())))


def add_pair_sums(sums: np.ndarray, one: Packed, other: Packed, tile: int) -> None:
    """Adds SUMS over the common raters of each pair of movies (x of ``one``, y of ``other``) to an
    array ``(sums, tile * tile)``. In a tile with itself a pair counts once, the lower movie as x."""
    ends = other.counts.cumsum(dtype=np.int64)
    if one is other:
        begin = np.arange(1, len(one.movies) + 1)
        count = np.repeat(ends, one.counts) - begin
    else:
        _, here, there = np.intersect1d(one.users, other.users, assume_unique=True, return_indices=True)
        first, size = np.zeros((2, len(one.users)), np.int64)
        first[here], size[here] = ends[there] - other.counts[there], other.counts[there]
        begin, count = np.repeat(first, one.counts), np.repeat(size, one.counts)
    done, start = count.cumsum(), 0
    while start < len(count):
        before = done[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(done, before + CHUNK, side="right")))
        each = count[start:stop]
        a = np.repeat(np.arange(start, stop), each)
        b = np.arange(len(a)) + np.repeat(begin[start:stop] - each.cumsum() + each, each)
        pair = one.movies[a].astype(np.int64) * tile + other.movies[b]
        x, y = one.stars[a].astype(np.int32), other.stars[b].astype(np.int32)
        del a, b
        sums[0] += np.bincount(pair, minlength=tile * tile)
        for total, left, right in zip(sums[1:], (x, y, x, y, x), (1, 1, x, y, y)):
            total += np.bincount(pair, left * right, tile * tile)
        start = stop


def _pack(tile: int):
    def run(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches))
        user, number, star = (rows.column(name).to_numpy() for name in ("user_id", "number", "rating"))
        columns = [pa.array([column.tobytes()], pa.binary()) for column in packed(user, number % tile, star)]
        yield pa.RecordBatch.from_arrays([*(pa.array([k.as_py()], pa.int32()) for k in key), *columns], names=["own", "part", *PACKED])

    return run


def _tile_sums(tile: int, least: int, group: int = 1):
    names = ["a", "b", *SUMS]

    def run(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high = (range(k.as_py() * group, (k.as_py() + 1) * group) for k in key[:2])
        tiles: dict[int, dict[int, Packed]] = defaultdict(dict)
        for batch in batches:
            for own, part, *columns in zip(*(batch.column(name) for name in ("own", "part", *PACKED))):
                tiles[own.as_py()][part.as_py()] = Packed(*(
                    np.frombuffer(column.as_buffer(), kind) for column, kind in zip(columns, PACKED.values())))
        sums = np.empty((len(SUMS), tile * tile))
        for one, other in ((one, other) for one in low for other in high if one <= other and one in tiles and other in tiles):
            sums.fill(0)
            for part in tiles[one].keys() & tiles[other].keys():
                add_pair_sums(sums, tiles[one][part], tiles[other][part], tile)
            every = np.flatnonzero(sums[0] >= least)
            for start in range(0, len(every), BATCH):
                found = every[start : start + BATCH]
                yield pa.RecordBatch.from_arrays([pa.array(column.astype(np.int64)) for column in (
                    one * tile + found // tile, other * tile + found % tile, *sums[:, found])], names=names)

    return run


def rating_sums(ratings: DataFrame, items: DataFrame, min_common: int = 1, tile: int = TILE,
                task_ratings: int = TASK_RATINGS) -> DataFrame:
    """``a, b, n, x, y, xx, yy, xy`` for each pair of movie numbers with ``min_common`` common raters.

    ``ratings`` holds one star for each user and movie; ``items`` is ``movie_id, number``.
    """
    tiles = max(1, -(-items.count() // tile))
    path = scratch_path(ratings.sparkSession, "numbered-ratings")
    ratings.join(items, "movie_id").select(F.coalesce("user_id", F.lit(NOBODY)).alias("user_id"), "number", "rating").write.parquet(path)
    rows = ratings.sparkSession.read.parquet(path)
    size = rows.count()
    group = GROUP if tiles >= 4 * GROUP and size * GROUP <= tiles * GROUP_RATINGS else 1
    groups = -(-tiles // group)
    shares = max(1, -(-2 * size * group // (tiles * task_ratings)))
    parts = max(shares, -(-size // (tiles * PART_RATINGS)))
    tile_parts = rows.withColumns({"own": F.floor(F.col("number") / tile).cast("int"),
                                   "part": F.pmod(F.xxhash64("user_id"), F.lit(parts)).cast("int")}).groupBy("own", "part").applyInArrow(
        _pack(tile), "own int, part int, " + ", ".join(f"{name} binary" for name in PACKED))
    own_group = F.floor(F.col("own") / group).cast("int")
    spread = tile_parts.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).select(
        "own", "part", *PACKED, F.least(own_group, "other").alias("low"), F.greatest(own_group, "other").alias("high"))
    task = F.expr(f"(high * (high + 1) div 2 + low) * {shares} + part % {shares}").cast("int")
    tasks = shares * groups * (groups + 1) // 2
    sums = spread.withColumn("task", task).repartitionById(min(tasks, 2000), "task").groupBy("low", "high", "task").applyInArrow(
        _tile_sums(tile, min_common if shares == 1 else 1, group), ", ".join(f"{name} bigint" for name in ("a", "b", *SUMS)))
    if shares > 1:
        sums = sums.groupBy("a", "b").agg(*(F.sum(name).alias(name) for name in SUMS)).where(F.col("n") >= min_common)
    return sums


def similar_movies(ratings: DataFrame, movies: DataFrame, k: int = 10, min_common: int = 20,
                   tile: int = TILE, task_ratings: int = TASK_RATINGS) -> DataFrame:
    """``movie_id, rank, other_id, n_common, similarity``: for each movie the k most similar ones.

    The similarity is the correlation of both movies' stars over the people who rated both,
    rounded to 9 decimals, the same in both directions. Pairs with fewer than ``min_common``
    common raters, or to one of which all gave the same star, have none. Ties go to the lower id.
    """
    path = scratch_path(ratings.sparkSession, "movie-numbers")
    numbered(movies.select("movie_id")).write.parquet(path)
    items = ratings.sparkSession.read.parquet(path).withColumnRenamed("id", "movie_id")
    sums = rating_sums(ratings, broadcast_if_small(items), min_common, tile, task_ratings)
    spread = {side: F.expr(f"n * {side}{side} - {side} * {side}") for side in "xy"}
    pairs = sums.where((spread["x"] > 0) & (spread["y"] > 0)).select("a", "b", F.col("n").alias("n_common"), F.round(
        F.expr("n * xy - x * y") / F.sqrt(spread["x"].cast("double") * spread["y"].cast("double")), 9).alias("similarity"))
    ends = F.explode(F.array(F.struct(F.col("a").alias("own"), F.col("b").alias("other")),
                             F.struct(F.col("b").alias("own"), F.col("a").alias("other"))))
    names = broadcast_if_small(items)
    known = (pairs.select(ends.alias("pair"), "n_common", "similarity").select("pair.*", "n_common", "similarity")
             .join(names.toDF("movie_id", "own"), "own").join(names.toDF("other_id", "other"), "other"))
    return top_k_per_group(known, ["movie_id"], k, [F.desc("similarity"), F.asc("other_id")]).select(
        "movie_id", "rank", "other_id", "n_common", "similarity")
