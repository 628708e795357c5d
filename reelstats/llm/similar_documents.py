"""Documents whose sets of word shingles have a high Jaccard similarity, and their groups.

Prefix filtering with several required matches: all shingles are put into one order, frequent
ones last, and each document is represented by the first few of its own. Two similar documents
must share some of these; the longer the prefixes, the more they must share. Each document
lengthens its prefix as long as that saves more expected verifications than it costs. As all
prefixes are at least LEAST_EXTRA longer than needed, partners share more than that many, so each
document's LEAST_EXTRA most frequent ones are not joined.

Of two documents, all that both hold up to the end of the prefix that ends first is in both
prefixes. Many shingles there that few documents hold tell it apart from all others, except
for those with which it shares enough of these few. In a large group of edited copies of one text,
most pairs are therefore never formed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm.components import connected_components
from reelstats.llm.tables import few_or_many, saved, without
from reelstats.llm.wordhash import mixed, shingle_set, word_hashes

SKETCH_ROWS, SKETCH_BITS, CHUNK = 3, 20, 1 << 16
PORTION = 1 << 20
#: Cost of verifying one pair, in units of reading one posting.
VERIFY_COST = 50
#: Shared shingles required beyond the first one, if the document is large enough.
LEAST_EXTRA, MAX_EXTRA = 16, 48
#: A shingle in the prefixes of at most so many documents is rare.
RARE = 32
#: How often shingles propose a leader before all remaining pairs are compared.
LEADER_ROUNDS = 4


def _slots(shingles: np.ndarray, row: int) -> np.ndarray:
    return (mixed(shingles + np.uint64(row)) >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def _node(shingles: np.ndarray) -> int:
    """Identifies a shingle set; equal sets have equal nodes."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).view(np.int64))


def _nodes(sets: list[np.ndarray]) -> pd.arrays.IntegerArray:
    """The node of each set; missing for the empty set."""
    return pd.arrays.IntegerArray(np.array([_node(x) for x in sets], np.int64), np.array([len(x) == 0 for x in sets], bool))


def _portions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows in parts of about PORTION characters of text, or one longer text."""
    for batch in batches:
        part = (batch["text"].str.len().fillna(0).cumsum() // PORTION).to_numpy()
        for rows in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(part)) + 1):
            yield batch.iloc[rows]


def _sets(texts: pd.Series, words: int) -> Iterator[np.ndarray]:
    return (shingle_set(word_hashes(text, True), words) for text in texts)


def _describe(words: int):
    """Rows for documents, then the task's shingle counts in compressed chunks."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((SKETCH_ROWS, 1 << SKETCH_BITS), np.int64)
        for batch in _portions(batches):
            sets = list(_sets(batch["text"], words))
            every = np.concatenate([*sets, np.empty(0, np.uint64)])
            for row in range(SKETCH_ROWS):
                counts[row] += np.bincount(_slots(every, row), minlength=1 << SKETCH_BITS)
            yield pd.DataFrame({"doc": batch["doc"], "n": [len(x) for x in sets], "node": _nodes(sets),
                                "chunk": pd.array([None] * len(sets), "Int32"), "counts": None})
        chunks = counts.reshape(-1, CHUNK)
        used = [i for i in range(len(chunks)) if chunks[i].any()]
        yield pd.DataFrame({
            "doc": pd.array([None] * len(used), "Int64"), "n": pd.array([None] * len(used), "Int64"),
            "node": pd.array([None] * len(used), "Int64"), "chunk": pd.array(used, "Int32"),
            "counts": [zlib.compress(chunks[i].astype("<u4").tobytes(), 1) for i in used]})

    return run


def _add_chunks(key: tuple[Any, ...], batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros(CHUNK, np.int64)
    for batch in batches:
        for packed in batch["counts"]:
            total += np.frombuffer(zlib.decompress(packed), "<u4")
    yield pd.DataFrame({"chunk": [key[0]], "counts": [total.astype("<f4").tobytes()]})


def _frequency_classes(described: DataFrame) -> np.ndarray:
    """For each slot of the sketch, the binary logarithm of its count above the usual count.

    Collected to the driver: its size is fixed by SKETCH_ROWS and SKETCH_BITS.
    """
    merged = described.where("chunk is not null").select("chunk", "counts").groupBy("chunk").applyInPandas(
        _add_chunks, "chunk int, counts binary")
    counts = np.zeros((SKETCH_ROWS << SKETCH_BITS) // CHUNK * CHUNK, np.float32).reshape(-1, CHUNK)
    for chunk, packed in merged.collect():
        counts[chunk] = np.frombuffer(packed, "<f4")
    classes = np.empty((SKETCH_ROWS, 1 << SKETCH_BITS), np.int8)
    for row, of_row in enumerate(counts.reshape(SKETCH_ROWS, -1)):
        usual = np.median(of_row)
        classes[row] = np.frexp(np.maximum(0, np.floor(of_row - usual - 2 * np.sqrt(usual))))[1]
    return classes


def _least_overlap(n: Column, percent: int) -> Column:
    return F.ceil(percent * n / F.lit(100))


def _not_joined(n: Column, percent: int) -> Column:
    """How many frequent shingles of a set's prefix are left out of the join."""
    return F.least(F.lit(LEAST_EXTRA), _least_overlap(n, percent) - 1)


def _extra_matches(classes: np.ndarray, least_overlap: int) -> int:
    """By how much a document's prefix exceeds the shortest valid one.

    A partner has to share `1 + extra` of its shingles, so at most (postings of the prefix) /
    (1 + extra) documents are verified.
    """
    extra = np.arange(min(LEAST_EXTRA, least_overlap - 1), min(MAX_EXTRA, least_overlap - 1) + 1)
    postings = np.cumsum(np.where(classes > 0, 2.0 ** classes, 0))[len(classes) - least_overlap + extra]
    return int(extra[np.argmin(extra + postings + VERIFY_COST * postings / (1 + extra))])


def _postings(words: int, percent: int, classes: np.ndarray):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _portions(batches):
            parts = []
            for shingles in _sets(batch["text"], words):
                if not len(shingles):
                    continue
                of_each = np.min([classes[row][_slots(shingles, row)] for row in range(SKETCH_ROWS)], axis=0)
                order = np.argsort(of_each, kind="stable")
                size = len(shingles)
                least_overlap = -(-percent * size // 100)
                extra = _extra_matches(of_each[order], least_overlap)
                prefix = order[: size - least_overlap + 1 + extra]
                end = int(of_each[prefix[-1]]) << 16 | int(shingles[prefix[-1]]) >> 48
                parts.append((shingles[prefix], _node(shingles), size, extra, end))
            lengths = [len(part[0]) for part in parts]
            yield pd.DataFrame({
                "token": (np.concatenate([part[0] for part in parts]) if parts else np.empty(0, np.uint64)).view(np.int64),
                "node": np.repeat(np.array([part[1] for part in parts], np.int64), lengths),
                "n": np.repeat(np.array([part[2] for part in parts], np.int32), lengths),
                "extra": np.repeat(np.array([part[3] for part in parts], np.int32), lengths),
                "end": np.repeat(np.array([part[4] for part in parts], np.int32), lengths)})

    return run


def _set_rows(words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _portions(batches):
            sets = list(_sets(batch["text"], words))
            yield pd.DataFrame({"node": _nodes(sets),
                                "shingles": [x.view(np.int64) for x in sets]})

    return run


def _needed(a_n: Column, b_n: Column, percent: int) -> Column:
    """How many shingles two similar sets of these sizes have in common at least."""
    return F.ceil(percent * (a_n + b_n) / F.lit(100 + percent))


def _promising(pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs `a, b, a_n, b_n, a_extra, b_extra, shared` that share enough joined shingles.

    What they have in common is joined, or left out as frequent, or lies beyond the prefix that
    ends first.
    """
    needed = _needed(F.col("a_n"), F.col("b_n"), percent)
    beyond = F.greatest(*[_least_overlap(F.col(f"{x}_n"), percent) - 1 - F.col(f"{x}_extra") for x in "ab"])
    left_out = _not_joined(F.greatest("a_n", "b_n"), percent)
    return pairs.where((F.col("shared") + beyond + left_out >= needed)
                       & (100 * F.least("a_n", "b_n") >= percent * F.greatest("a_n", "b_n")))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("a_set"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("b_set"))
    common = F.size(F.array_intersect("a_set", "b_set"))
    return pairs.select("a", "b").join(left, "a").join(right, "b").withColumn("common", common).where(
        100 * F.col("common") >= percent * (F.size("a_set") + F.size("b_set") - F.col("common"))).select("a", "b")


def _shared_postings(docs: DataFrame, described: DataFrame, words: int, percent: int) -> DataFrame:
    """`token, node, n, extra, end, most, rare, joined`: the shingles by which different sets can
    find each other.

    `end` is the place in the order of all shingles where the set's prefix ends, and `most` how
    many shingles the set can share, rare ones aside, with one whose prefix does not end before.
    """
    classes = _frequency_classes(described)
    postings = saved(docs.select("text").mapInPandas(
        _postings(words, percent, classes), "token bigint, node bigint, n int, extra int, end int"), "postings")
    shared = postings.groupBy("token").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.count("*").alias("uses"))
    of_node = Window.partitionBy("node").orderBy(F.desc("uses"), "token")
    common = F.count_if(F.col("uses") > RARE).over(of_node.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    ranked = postings.join(shared.where("low < high").select("token", "uses"), "token").distinct().withColumns({
        "joined": F.row_number().over(of_node) > _not_joined(F.col("n"), percent),
        "most": (common + _least_overlap(F.col("n"), percent) - 1 - F.col("extra")).cast("int")})
    return saved(ranked.withColumn("rare", F.col("uses") <= RARE).where("rare or joined").drop("uses"), "shared-postings")


def _between_groups(postings: DataFrame, links: DataFrame | None) -> DataFrame:
    """The postings of tokens that still connect different groups, each with its group `root`
    and the token's largest group `main`."""
    if links is None:
        postings = postings.withColumn("root", F.col("node"))
    else:
        groups = saved(connected_components(links), "groups").toDF("node", "root")
        postings = postings.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    tokens = postings.groupBy("token", "root").agg(F.count("*").alias("members")).groupBy("token").agg(
        F.max_by("root", F.struct("members", "root")).alias("main"), F.count("*").alias("groups")).where("groups > 1")
    return saved(postings.join(tokens.drop("groups"), "token"), "open-postings")


def _leader_pairs(postings: DataFrame, number: int, percent: int) -> DataFrame:
    """Each shingle proposes one of its sets to the others; each set takes the proposal with
    which it shares most. This joins most near copies at a cost linear in their number."""
    postings = postings.where("joined")
    chosen = postings.groupBy("token").agg(F.min(F.struct(F.xxhash64("node", F.lit(number)).alias("draw"), F.col("node").alias("a"),
                                                          F.col("n").alias("a_n"), F.col("extra").alias("a_extra"), F.col("root").alias("a_root"))).alias("leader"))
    pairs = postings.join(chosen.select("token", "leader.*"), "token").where("root != a_root").groupBy(
        "a", F.col("node").alias("b"), "a_n", F.col("n").alias("b_n"), "a_extra", F.col("extra").alias("b_extra")).agg(F.count("*").alias("shared"))
    return _promising(pairs, percent).groupBy("b").agg(F.max_by("a", F.struct("shared", "a")).alias("a")).select("a", "b")


def _sharing_a_token(postings: DataFrame, percent: int) -> DataFrame:
    """One row for each token and two of its sets, of different groups, that can be similar.

    Each token's largest group is paired with the others and never with itself. `lacking` is the
    number of rare tokens that the two must share; if there are any, only those are joined.
    """
    one, other = (postings.select("token", "main", "rare", *[F.col(c).alias(f"{side}_{c}") for c in ("node", "n", "extra", "root", "end", "most")])
                  for side in "xy")
    most = F.greatest(F.when(F.col("x_end") <= F.col("y_end"), F.col("x_most")), F.when(F.col("y_end") <= F.col("x_end"), F.col("y_most")))
    lacking = F.greatest(F.lit(0), _needed(F.col("x_n"), F.col("y_n"), percent) - most)
    return one.where("x_root != main").join(other.drop("main", "rare"), "token").where(
        (F.col("x_root") != F.col("y_root")) & ((F.col("y_root") == F.col("main")) | (F.col("x_node") < F.col("y_node")))
        & (100 * F.least("x_n", "y_n") >= percent * F.greatest("x_n", "y_n")) & (F.col("rare") | (lacking == 0))).withColumn("lacking", lacking)


def _all_pairs_between_groups(postings: DataFrame, percent: int) -> DataFrame:
    """Every promising pair of different groups."""
    swapped = F.col("x_node") > F.col("y_node")
    pairs = _sharing_a_token(postings, percent).select("rare", "lacking", *[
        F.when(swapped, F.col(second)).otherwise(F.col(first)).alias(name) for name, first, second in (
            ("a", "x_node", "y_node"), ("b", "y_node", "x_node"), ("a_n", "x_n", "y_n"), ("b_n", "y_n", "x_n"),
            ("a_extra", "x_extra", "y_extra"), ("b_extra", "y_extra", "x_extra"))])
    counted = pairs.groupBy(*pairs.columns[1:]).agg(F.count("*").alias("shared"), F.count_if("rare").alias("shared_rare"))
    return _promising(counted.where("lacking = 0"), percent).union(
        counted.where("lacking > 0 and shared_rare >= lacking")).select("a", "b")


def _links(docs: DataFrame, described: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between different shingle sets that connect everything that is similar."""

    def verified(pairs: DataFrame) -> DataFrame:
        pairs = saved(pairs, "pairs")
        nodes = saved(pairs.select("a").union(pairs.select("b")).distinct().toDF("node"), "pair-nodes")
        wanted = saved(described.where("chunk is null").join(few_or_many(nodes), "node").select("doc").distinct(), "pair-documents")
        found = docs.join(few_or_many(wanted), docs["doc"].eqNullSafe(wanted["doc"]), "left_semi").select("text").mapInPandas(
            _set_rows(words), "node bigint, shingles array<bigint>")
        sets = saved(found.join(few_or_many(nodes), "node", "left_semi").dropDuplicates(["node"]), "pair-sets")
        return saved(_verified(pairs, sets, percent), "links")

    postings, links = _shared_postings(docs, described, words, percent), None
    for number in range(LEADER_ROUNDS):
        open_postings = _between_groups(postings, links)
        found = verified(_leader_pairs(open_postings, number, percent))
        if found.isEmpty():
            break
        links = found if links is None else links.union(found)
    found = verified(_all_pairs_between_groups(_between_groups(postings, links), percent))
    return found if links is None else links.union(found)


def similar_document_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                            words: int = 4, percent: int = 85) -> DataFrame:
    """For each row of `docs`: `key, n_shingles, component_id`.

    A document's set holds its distinct shingles of `words` lower-cased (A-Z) words. Two
    documents are linked if 100 * common shingles >= percent * all shingles of both;
    `component_id` is the smallest key that links reach. Texts with fewer words form a single
    shingle; empty or missing texts have none and stay alone. Repeated rows are returned as
    often as they occur, rows that share a key share a component, and a null key is never the
    name of a component. Other columns of `docs` are ignored. Sets are told apart by 64-bit
    hashes.
    """
    docs = docs.select(F.col(key).cast("bigint").alias("doc"), F.col(text).alias("text"))
    described = saved(docs.mapInPandas(
        _describe(words), "doc bigint, n bigint, node bigint, chunk int, counts binary"), "described")
    links = _links(docs, described, words, percent)
    rows = described.where("chunk is null").select("doc", "n", "node")
    keyed = rows.where("doc is not null and node is not null")
    several = keyed.groupBy("doc").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    same_key = keyed.join(several, "doc").select(F.col("node").alias("a"), F.col("low").alias("b"))
    groups = saved(connected_components(links.union(same_key)), "groups")
    firsts = rows.where("node is not null").groupBy("node").agg(F.min("doc").alias("first"))
    rooted = saved(firsts.join(groups.toDF("node", "root"), "node", "left").withColumn(
        "root", F.coalesce("root", "node")), "rooted")
    names = rooted.groupBy("root").agg(F.min("first").alias("component"))
    named = rooted.join(names, "root").select("node", "component")
    return rows.join(named, "node", "left").select(
        F.col("doc").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4,
                           percent: int = 85) -> DataFrame:
    """The rows of `docs` whose key names their group of similar documents, with all columns.

    Of rows that share a key one stays; rows without a key all stay.
    """
    groups = saved(similar_document_groups(docs, key, text, words, percent), "similar")
    rest = without(docs, groups.where(F.col(key) != F.col("component_id")).select(key), key)
    repeated = saved(groups.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").select(key), "repeated-keys")
    if repeated.isEmpty():
        return rest
    return without(rest, repeated, key).union(rest.join(few_or_many(repeated), key, "left_semi").select(*docs.columns).dropDuplicates([key]))
