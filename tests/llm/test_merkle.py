"""Digest trees and their proofs against a plain level-by-level version."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reelstats.llm import merkle

ODD_ROWS = [  # made up: missing values, line breaks, wide characters, a group of one, equal rows
    (5, "b", "en", 3, "x\ny"), (1, "b", None, None, None), (None, "b", "en", 0, ""), (7, None, "en", 1, "-"),
    (9, "é", "fr", 2, "é\n"), (4, "b", "en", 3, "a" * 100_000), (2, "b", "en", 3, "1:2"), (2, "b", "en", 3, "1:2"),
    (2**60 + 1, "b", "en", 3, "\n\n"), (8, "", "", 0, "z"), (3, "b", "en", 9, "w")]
COLUMNS = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def plain_tree(nodes):
    """The root, and for each node its siblings on every level."""
    siblings, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for own, place in zip(siblings, places):
            run = place // 3 * 3
            own.append(("".join(nodes[run:place]), "".join(nodes[place + 1 : run + 3])))
        nodes = [sha(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
        places = [place // 3 for place in places]
    return nodes[0], siblings


def plain_proofs(rows):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row[1]].append(row)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = sorted(by_source[source], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees.append((own, *plain_tree([leaf(row) for row in own])))
    root, above = plain_tree([tree[1] for tree in trees])
    result = []
    for (own, subroot, siblings), higher in zip(trees, above):
        for row, path in zip(own, siblings):
            received = row[:4] + (row[4].replace("\n", "") if row[4] else row[4],)
            end = leaf(received)
            for before, after in path + higher:
                end = sha(before, end, after)
            result.append((row[0], leaf(row), subroot, root, sha(*[x for pair in path + higher for x in pair]), end, end == root))
    return result


def key(row):
    return tuple((value is not None, value) for value in row)


@pytest.mark.parametrize("levels", [1, 7])
def test_proofs_match_plain_trees(spark, levels):
    many = [(i, f"s{i * i % 3}", "en", i, f"text\n{i}" if i % 2 else f"text {i}") for i in range(100, 180)]
    rows = ODD_ROWS + many
    docs = spark.createDataFrame([row + ("extra",) for row in rows], COLUMNS + ", root string").repartition(5)
    found = merkle.merkle_proofs(docs, {"text": F.replace("text", F.lit("\n"), F.lit(""))}, block_levels=levels)
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, found.collect()), key=key) == sorted(plain_proofs(rows), key=key)


def test_single_row_and_empty_table(spark):
    one = merkle.merkle_proofs(spark.createDataFrame([(1, None, None, None, None)], COLUMNS)).collect()[0]
    assert one["leaf"] == one["subroot"] == one["root"] == one["folded_root"] == leaf((1, None, None, None, None))
    assert one["proof_sha256"] == sha() and one["verified"]
    assert merkle.merkle_proofs(spark.createDataFrame([], COLUMNS)).count() == 0


@pytest.mark.parametrize("count", [1, 2, 3, 4, 9, 10, 28, 100])
def test_sweeps_match_plain_tree(count):
    leaves = [str(i) for i in range(count)]
    root, siblings = plain_tree(leaves)
    height = next(h for h in range(9) if 3**h >= count)
    top, inner = merkle.forward_sweep(leaves, height)
    assert top == root
    assert merkle.backward_sweep(count, height, inner, (("a", "b"),)) == [(*own, ("a", "b")) for own in siblings]
