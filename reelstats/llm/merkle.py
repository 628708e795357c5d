"""A tree of digests over a dataset, with a proof for every row.

The tree is worked through by messages between its nodes. Each node has a label, larger than
those of its children: a forward sweep in label order sends every digest to the parent's
label, and a backward sweep sends every node's path to the root down to its children, until
it reaches the leaves. The messages wait in priority queues ordered by label: between tasks
that is Spark's shuffle, sorted within partitions, which spills to disk; within a task, which
takes a block of neighbouring nodes at a time, it is a heap. A block spans BLOCK_LEVELS levels,
so a tree takes one job for that many levels in each direction, and no task holds a whole tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Mapping
from heapq import heappop, heappush
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from reelstats.llm.arrow_rows import batches_of, rows_of
from reelstats.llm.tables import few_or_many, saved

ARITY, BLOCK_LEVELS = 3, 7
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

Path = tuple[tuple[str, str], ...]


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _height(leaves: int) -> int:
    height = 0
    while ARITY**height < leaves:
        height += 1
    return height


def _parent(end: int, level: int, leaves: int) -> int:
    """Nodes are labelled with their last leaf and their level; this is the last leaf of the
    parent of the node (end, level)."""
    width = ARITY ** (level + 1)
    return min((end // width + 1) * width, leaves) - 1


def forward_sweep(leaves: list[str], height: int) -> tuple[str, list[list[str]]]:
    """The digest at the top, and the digests of every inner node's children in label order."""
    queue: list[tuple[int, int, int, str]] = []
    inner, top = [], ""
    for place, top in enumerate(leaves):
        if height:
            heappush(queue, (_parent(place, 0, len(leaves)), 1, place, top))
        while queue and queue[0][0] == place:
            level, children = queue[0][1], []
            while queue and queue[0][:2] == (place, level):
                children.append(heappop(queue)[3])
            inner.append(children)
            top = digest(*children)
            if level < height:
                heappush(queue, (_parent(place, level, len(leaves)), level + 1, place, top))
    return top, inner


def backward_sweep(count: int, height: int, inner: list[list[str]], path: Path) -> list[Path]:
    """For each leaf the siblings on its way to the root, as (before, after) for every level.
    `path` holds those above the top; `inner` is used up."""
    queue, paths = [(1 - count, -height, path)], [path] * count
    while queue:
        end, level, path = heappop(queue)
        if not level:
            paths[-end] = path
            continue
        children, width = inner.pop(), ARITY ** (-level - 1)
        first = -end // (width * ARITY) * ARITY
        for nth in range(len(children)):
            child = min((first + nth + 1) * width, count) - 1
            siblings = "".join(children[:nth]), "".join(children[nth + 1 :])
            heappush(queue, (-child, level + 1, (siblings, *path)))
    return paths


def folded(leaf: str, path: Path) -> str:
    """The root that follows from a leaf and its siblings."""
    for before, after in path:
        leaf = digest(before, leaf, after)
    return leaf


NODES = "tree bigint, place bigint, size bigint, digest string"
PATHS = "tree bigint, block bigint, path array<string>, subroot string"


def _in_blocks(nodes: DataFrame) -> DataFrame:
    """The queue between tasks: messages to one block arrive together and by place."""
    return nodes.repartition("tree", "block").sortWithinPartitions("tree", "block", "place")


def _levels(nodes: DataFrame, step: int) -> list[DataFrame]:
    """The nodes, and those `step` levels higher, up to one node for each tree."""
    fields = StructType.fromDDL(NODES)

    def climb(batches: Iterable) -> Iterator:
        def parents() -> Iterator[tuple]:
            for (tree, block), members in groupby(rows_of(batches), itemgetter(0, 1)):
                *_, sizes, digests = zip(*members)
                top, _ = forward_sweep(list(digests), min(step, _height(sizes[0])))
                yield tree, block, -(-sizes[0] // ARITY**step), top

        return batches_of(parents(), fields)

    levels = [nodes]
    while True:
        below = levels[-1].select("tree", _block(step), "place", "size", "digest")
        levels.append(saved(_in_blocks(below).mapInArrow(climb, NODES), "digests"))
        if levels[-1].where("size > 1").isEmpty():
            return levels


def _block(step: int) -> Column:
    return F.floor(F.col("place") / ARITY**step).alias("block")


def _descend(nodes: DataFrame, paths: DataFrame, step: int, name: str, result, schema: str) -> DataFrame:
    """`result(node, path, subroot)` for each node, where `paths` reach the blocks of `nodes`."""
    fields = StructType.fromDDL(schema)

    def run(batches: Iterable) -> Iterator:
        def children() -> Iterator[tuple]:
            for _, members in groupby(rows_of(batches), itemgetter(0, 1)):
                *_, given, subroot = next(members)
                members = list(members)
                height = min(step, _height(members[0][3]))
                _, inner = forward_sweep([member[4] for member in members], height)
                above = tuple(zip(given[::2], given[1::2]))
                for member, path in zip(members, backward_sweep(len(members), height, inner, above)):
                    yield result(member, path, subroot)

        return batches_of(children(), fields)

    received = F.col("received") if "received" in nodes.columns else F.lit(None).cast("string").alias("received")
    given = nodes.select("tree", _block(step), "place", "size", "digest", F.col(name).alias("name"), received, F.lit(None).cast("array<string>").alias("path"), F.lit(None).cast("string").alias("subroot"))
    asked = paths.withColumn("place", F.lit(-1))
    return _in_blocks(given.unionByName(asked, allowMissingColumns=True)).mapInArrow(run, schema)


def _flat(path: Path) -> list[str]:
    return [side for siblings in path for side in siblings]


def _to_next(node: tuple, path: Path, subroot: str | None) -> tuple:
    return node[0], node[2], _flat(path), subroot


def _to_tree(node: tuple, path: Path, _: None) -> tuple:
    return node[5], 0, _flat(path), node[4]


def _to_row(node: tuple, path: Path, subroot: str) -> tuple:
    return node[5], node[4], subroot, digest(*_flat(path)), folded(node[6], path)


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """The rows sorted over all partitions, with their `place` counted from 0."""
    part = F.shiftright("row", 33).alias("part")
    rows = saved(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "row", F.monotonically_increasing_id()), "sorted")
    starts, total = [], 0
    for number, count in sorted(rows.groupBy(part).count().collect()):  # one row for each partition
        starts.append((number, total))
        total += count
    starts = rows.sparkSession.createDataFrame(starts, "part bigint, start bigint")
    return rows.withColumn("part", part).join(F.broadcast(starts), "part").withColumn(
        "place", F.col("start") + F.col("row").bitwiseAND(F.lit((1 << 33) - 1))).drop("part", "start", "row")


def _leaf(values: Iterable[Column]) -> Column:
    """SHA-256 of the values, each as `-` if missing, else as its length in bytes, `:` and itself."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts]), 256)


def merkle_proofs(docs: DataFrame, received: Mapping[str, Column] | None = None, key: str = "doc_id",
                  group: str = "source", fields: tuple[str, ...] = FIELDS,
                  block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """For each row of `docs`: `key, leaf, subroot, root, proof_sha256, folded_root, verified`.

    A leaf is the digest of a row's `fields`. The leaves of each group, by ascending key, form a
    tree: every ARITY neighbours, or the fewer that remain, give the digest of their
    concatenation, up to one `subroot`. The subroots by ascending group, the missing group
    first, form the tree of the whole dataset. `proof_sha256` is the digest of all siblings on
    the way to the root.

    `received` gives the values of some fields in a copy that is to be checked against the
    tree, as expressions over `docs`. `folded_root` follows from the received row and the
    original siblings; the copy is `verified` if it equals `root`.

    Missing keys come first, rows that share a key are ordered by their digests, and repeated rows
    are leaves of their own. An empty table has no rows. Texts are hashed whole by Spark in one
    scan. Columns that are not in `fields` are ignored.
    """
    received = received or {}
    leaf = _leaf(F.col(name) for name in fields)
    leaves = _numbered(saved(docs.select(
        F.col(key).alias("name"), F.col(group).cast("string").alias("group"), leaf.alias("digest"),
        (_leaf(received.get(name, F.col(name)) for name in fields) if received else leaf).alias("received")), "hashed"),
        "group", "name", "digest")
    groups = saved(leaves.groupBy("group").agg(F.min("place").alias("tree"), F.count("*").alias("size")), "groups")
    groups = few_or_many(groups.withColumnRenamed("group", "own"))
    leaves = saved(leaves.join(groups, F.col("group").eqNullSafe(F.col("own"))).select(
        "tree", (F.col("place") - F.col("tree")).alias("place"), "size", "digest", "name", "received"), "leaves")

    trees = _levels(leaves, block_levels)
    subroots = _numbered(trees[-1].select(F.col("tree").alias("name"), "digest"), "name")
    count = subroots.count()
    tops = _levels(saved(subroots.select(F.lit(0).cast("bigint").alias("tree"), "place", F.lit(count).alias("size"), "digest", "name"), "subroots"), block_levels)
    top = tops[-1].first()
    root = top["digest"] if top else None

    paths = docs.sparkSession.createDataFrame([(0, 0, [], None)] if top else [], PATHS)
    for nodes in reversed(tops[1:-1]):
        paths = saved(_descend(nodes, paths, block_levels, "tree", _to_next, PATHS), "paths")
    paths = saved(_descend(tops[0], paths, block_levels, "name", _to_tree, PATHS), "paths")
    for nodes in reversed(trees[1:-1]):
        paths = saved(_descend(nodes, paths, block_levels, "tree", _to_next, PATHS), "paths")
    kind: DataType = docs.schema[key].dataType
    proofs = _descend(leaves, paths, block_levels, "name", _to_row,
                      f"name {kind.simpleString()}, leaf string, subroot string, proof_sha256 string, folded_root string")
    return proofs.select(F.col("name").alias(key), "leaf", "subroot", F.lit(root).alias("root"), "proof_sha256",
                         "folded_root", (F.col("folded_root") == F.lit(root)).alias("verified"))
