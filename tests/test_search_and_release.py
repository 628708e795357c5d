"""Ranked search, sessions and anonymous releases against plain versions."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reelstats.operators.sessions import merged_sessions, session_parts
from reelstats.plans import release, text_search
from reelstats.plans.release import publish_ratings
from reelstats.sources import tables
from reelstats.streaming import jobs

from .conftest import data_dir
from .test_streaming import land


def plain_search(files, searches, k):
    split = {path: Counter(re.findall(r"[^\W_]+", text.lower())) for path, text in files.items()}
    split = {path: own for path, own in split.items() if own}
    mean, found = sum(sum(own.values()) for own in split.values()) / len(split), []
    for text in searches:
        scores = Counter()
        for word in set(re.findall(r"[^\W_]+", text.lower())):
            d = sum(word in own for own in split.values())
            for path, own in split.items():
                if word in own:
                    scores[path] += math.log(1 + (len(split) - d + 0.5) / (d + 0.5)) * 2.2 * own[word] / (
                        own[word] + 0.3 + 0.9 * sum(own.values()) / mean)
        best = sorted(scores.items(), key=lambda item: (-round(item[1], 10), item[0].encode()))[:k]
        found += [(text, rank, path, pytest.approx(score)) for rank, (path, score) in enumerate(best, 1)]
    return found


def test_search_equals_scores_of_all_files(spark, tmp_path):
    rng, vocabulary = random.Random(3), ["night", "Night", "café", "love", "song", "ночь", "a", "1100"]
    lines = [(f"f{n % 23}", " ".join(rng.choices(vocabulary, weights=range(1, 9), k=rng.randrange(9)))) for n in range(90)] + [("empty", " ! ")]
    files = defaultdict(str)
    for path, line in lines:
        files[path] += line + "\n"
    index = str(tmp_path / "index")
    text_search.write_index(spark.createDataFrame(lines, "path string, line string"), index)
    searches = ["love NIGHT", "night night love", "café", "unknown", "", "ночь 1100 song"]
    found = text_search.search(spark, index, searches, 5).collect()
    order = {text: place for place, text in enumerate(searches)}
    assert sorted(map(tuple, found), key=lambda row: (order[row[0]], row[1])) == plain_search(files, searches, 5)
    assert [r[1:] for r in sorted(found) if r[0] == searches[0]] == [r[1:] for r in sorted(found) if r[0] == searches[1]]


def plain_sessions(events, gap):
    by_user, found = defaultdict(list), []
    for user, movie, star, ts, _ in events:
        if ts is not None and star and 1 <= star <= 5:
            by_user[user].append((ts, movie))
    for user, own in by_user.items():
        own.sort()
        runs = [[own[0]]]
        for event in own[1:]:
            runs[-1].append(event) if event[0] - runs[-1][-1][0] <= gap else runs.append([event])
        found += [(user, run[0][0], run[-1][0], len(run), len({movie for _, movie in run})) for run in runs]
    return sorted(found)


def test_sessions_do_not_depend_on_arrival(spark, tmp_path):
    rng, gap = random.Random(9), 10
    events = [(rng.randrange(4), rng.randrange(5), rng.randrange(7), rng.choice([None, -7, 0, 10, 11, *range(300)]), None) for _ in range(160)]
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    for start in range(0, 160, 8):  # more batches than it takes to merge the changelog
        land(spark, landing, events[start : start + 8], tables.RATINGS_SCHEMA)
        if start % 40 == 0:
            jobs.stream_rating_sessions(spark, landing, state, gap, 1)
    jobs.stream_rating_sessions(spark, landing, state, gap, 1)
    assert sorted(map(tuple, jobs.rating_sessions_result(spark, state, gap).collect())) == plain_sessions(events, gap)
    whole = merged_sessions(session_parts(spark.createDataFrame(events, tables.RATINGS_SCHEMA), gap), gap)
    assert sorted((*row[:4], len(row[4])) for row in whole.collect()) == plain_sessions(events, gap)


def test_release_holds_complete_users_under_new_numbers(spark, tmp_path):
    movies = [(1, "A (1990)", "War"), (2, "B::C", "War"), (3, "D", ""), (4, "E:", "War"), (5, "F", "Drama|War")]
    users = [(10, "M", 25, 3, "00123"), (11, "F", 1, 0, "x"), (12, "m", 25, 3, "1"), (13, "M", 25, 21, "1"), (14, "M", 25, 3, None), (15, "F", 56, 20, "9")]
    ratings = [(user, movie, 4, 100 + movie, None) for user in range(10, 16) for movie in range(1, 6) if (user, movie) != (15, 5)]
    out = str(tmp_path / "release")
    publish_ratings(spark.createDataFrame(ratings + [(10, 1, 2, 500, None)], tables.RATINGS_SCHEMA),
                    spark.createDataFrame(users, tables.USERS_SCHEMA), spark.createDataFrame(movies, tables.MOVIES_SCHEMA), out, least_ratings=2)
    lines = {name: {row[0] for row in spark.read.text(f"{out}/{name}").collect()} for name in ("movies", "users", "ratings")}
    no = {user: place for place, user in enumerate(sorted((10, 11), key=lambda u: hashlib.md5(f"release:42:{u}".encode()).hexdigest()), 1)}
    assert lines["movies"] == {"1::A (1990)::War", "5::F::Drama|War"}
    assert lines["users"] == {f"{no[10]}::M::25::3::00123", f"{no[11]}::F::1::0::x"}
    assert lines["ratings"] == {f"{no[10]}::1::2::500", f"{no[10]}::5::4::105", f"{no[11]}::1::4::101", f"{no[11]}::5::4::105"}


def test_release_of_stored_ratings_numbers_users_without_gaps(spark):
    lines = release.run_publish_ratings(spark, data_dir("sf0.01")).where("file = 'users'").select(F.split("line", "::")[0].cast("int")).collect()
    assert sorted(row[0] for row in lines) == list(range(1, len(lines) + 1)) and lines
