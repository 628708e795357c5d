"""Similar movies against a plain count over all users, in one and in many tiles."""

import itertools
import random
import tracemalloc
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

from reelstats.operators import similarity
from reelstats.operators.ratings import current_ratings
from reelstats.sources import tables

from .conftest import data_dir


def plain_similar(ratings, movies, k, min_common):
    by_user = defaultdict(list)
    for user, movie, star in ratings:
        if movie in movies:
            by_user[user].append((movie, star))
    common = defaultdict(list)
    for own in by_user.values():
        for (a, x), (b, y) in itertools.permutations(own, 2):
            common[a, b].append((x, y))
    lists = defaultdict(list)
    for (a, b), stars in common.items():
        x, y = np.array(stars, float).T
        if len(stars) >= min_common and len(set(x)) > 1 and len(set(y)) > 1:
            lists[a].append((-np.corrcoef(x, y)[0, 1], b, len(stars)))
    return {a: own for a, own in lists.items()}


@pytest.mark.parametrize("tile, task_ratings", [(2048, 10**6), (7, 50)])
def test_equals_a_plain_count(spark, tile, task_ratings):
    rng = random.Random(1)
    rows = [(user, movie, rng.choice([1, 2, 3, 4, 5, 5])) for user in range(60) for movie in range(1, 31)
            if user < 3 or rng.random() < 0.4]  # users 0 to 2 rated everything
    rows += [(user, 2**40, 3) for user in range(60)] + [(1, 999, 4)]  # one star from all; not in the catalogue
    movies = [*range(1, 31), 2**40, 50]
    found = similarity.similar_movies(spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating int"),
                                      spark.createDataFrame([(m,) for m in movies], "movie_id bigint"), 5, 8, tile, task_ratings).collect()
    plain = plain_similar(rows, set(movies), 5, 8)
    assert {row["movie_id"] for row in found} == set(plain)
    lists = defaultdict(list)
    for row in sorted(found, key=lambda row: (row["movie_id"], row["rank"])):
        lists[row["movie_id"]].append(row)
        assert any(b == row["other_id"] and n == row["n_common"] and abs(-r - row["similarity"]) < 1e-8 for r, b, n in plain[row["movie_id"]])
    for movie, own in lists.items():
        assert [row["rank"] for row in own] == list(range(1, min(5, len(plain[movie])) + 1))
        assert np.allclose([row["similarity"] for row in own], [-r for r, *_ in sorted(plain[movie])[:5]], atol=1e-8)
        assert own == sorted(own, key=lambda row: (-row["similarity"], row["other_id"]))


def test_tiles_change_nothing_on_stored_ratings(spark):
    folder = data_dir("sf0.001")
    rated, movies = current_ratings(tables.ratings(spark, folder)), tables.movies(spark, folder)
    one, many = (sorted(map(tuple, similarity.similar_movies(rated, movies, 10, 5, tile, size).collect()))
                 for tile, size in ((2048, 10**7), (16, 2000)))
    assert one == many and one


def test_no_ratings(spark):
    none = spark.createDataFrame([], "user_id bigint, movie_id bigint, rating int")
    assert similarity.similar_movies(none, none.select("movie_id")).count() == 0


def test_many_parts_of_users_change_nothing(spark, monkeypatch):
    folder = data_dir("sf0.001")
    rated, movies = current_ratings(tables.ratings(spark, folder)), tables.movies(spark, folder)
    found = []
    for size in (similarity.PART_RATINGS, 500):
        monkeypatch.setattr(similarity, "PART_RATINGS", size)
        found.append(sorted(map(tuple, similarity.similar_movies(rated, movies, 10, 5, 64).collect())))
    assert found[0] == found[1] and found[0]


def test_ratings_are_sent_to_few_tasks(spark, monkeypatch):
    def received(*_):
        def run(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = sum(batch.num_rows for batch in batches)
            yield pa.RecordBatch.from_pydict({name: [rows] for name in ("a", "b", *similarity.SUMS)})
        return run
    movies = 32
    rows = [(user, movie, 1 + (user + movie) % 5) for user in range(20) for movie in range(movies)]
    ratings = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating int")
    items = spark.createDataFrame([(movie, movie) for movie in range(movies)], "movie_id bigint, number int")
    pairs = similarity.rating_sums(ratings, items, tile=2).collect()
    assert sorted((row["a"], row["b"], row["n"]) for row in pairs) == [(a, b, 20) for a in range(movies) for b in range(a + 1, movies)]
    monkeypatch.setattr(similarity, "_tile_sums", received)
    tasks = similarity.rating_sums(ratings, items, tile=2).collect()
    assert sum(row["n"] for row in tasks) == 16 * 8  # each of the 16 tiles goes to 8 tasks, not to 16


def test_memory_of_a_task_does_not_grow_with_its_ratings():
    def peak(parts):
        rng = np.random.default_rng(1)
        columns = ["own", "part", *similarity.PACKED]
        rows = []
        for part in range(parts):
            own = similarity.packed(rng.integers(0, 500, 50_000), rng.integers(0, 64, 50_000), rng.integers(1, 6, 50_000))
            rows.append((0, part, *(column.tobytes() for column in own)))
        batches = [pa.RecordBatch.from_pylist([dict(zip(columns, row))]) for row in rows]
        tracemalloc.start()
        for found in similarity._tile_sums(64, 1)((pa.scalar(0), pa.scalar(0)), iter(batches)):
            assert found.num_rows <= similarity.BATCH
        size = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return size
    assert peak(8) < 1.2 * peak(1)
