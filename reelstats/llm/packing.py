"""Packing of tokenized documents into training sequences by the sum-of-squares rule."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.tables import saved
from reelstats.llm.token_ids import word_token_ids

#: Pieces that one task packs together; each such group leaves a few sequences part full.
GROUP_PIECES = 50_000
PIECES = "key bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def _cut(tokenizer: str, end_id: int, size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of, end = word_token_ids(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for key, text in zip(batch["key"], batch["text"]):
                ids = ids_of.of(text) + end
                total = len(ids) // 4
                for piece, start in enumerate(range(0, total, size)):
                    part = ids[4 * start : 4 * (start + size)]
                    rows.append((key, piece, start, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["key", "piece", "start", "length", "ids_crc32"]).astype({"key": "Int64"})

    return run


def sum_of_squares_bins(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each length and its offset there; no bin holds more than `size`.

    Lengths are placed from long to short. Each goes where the sum, over all gaps, of the
    squared number of open bins with that gap becomes smallest: into a new bin, or on top of
    an open one. This keeps bins of many different gaps at hand, so that most get filled.
    """
    bins, offsets = np.empty(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(size + 1)]
    counts = np.zeros(size + 1, np.int64)
    made = 0
    for item in np.argsort(-lengths, kind="stable"):
        length = int(lengths[item])
        level = 0
        if length < size:
            # Half the change of the sum if the piece is put on level 0 (a new bin), 1, 2, ...
            change = counts[length:] - counts[: size + 1 - length] + 1.0
            change[0] = counts[length] + 0.5
            change[-1] = 0.5 - counts[size - length]
            change[1:][counts[1 : size + 1 - length] == 0] = np.inf
            level = int(np.argmin(change))
        if level:
            bins[item] = open_bins[level].pop()
            counts[level] -= 1
        else:
            bins[item] = made
            made += 1
        offsets[item] = level
        if level + length < size:
            open_bins[level + length].append(int(bins[item]))
            counts[level + length] += 1
    return bins, offsets


def _pack(size: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "key", "piece", "ids_crc32"], ignore_index=True)
        bins, offsets = sum_of_squares_bins(group["length"].to_numpy(), size)
        number = group["part"].astype("int64") * (1 << 32) + bins
        return group.drop(columns="part").assign(sequence_id=number, offset=offsets)

    return run


def pack_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                   size: int = 2048, end_id: int = 0, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Places every document in sequences of at most `size` tokens.

    Returns one row per piece: `key, piece, start, length, ids_crc32, sequence_id, offset`. A
    document is its token ids and `end_id`; only longer ones are cut, into pieces of `size`
    tokens and a rest. `tokenizer` is the path of a tokenizer file that drops white space and
    that every worker can read. Pieces are dealt evenly to groups of about `group_pieces`,
    whatever their source, and each group is packed by itself. Missing and empty texts hold
    `end_id` alone; repeated rows are packed as often as they occur; other columns are ignored.
    """
    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    pieces = saved(rows.mapInPandas(_cut(tokenizer, end_id, size), PIECES), "pieces")
    groups = max(1, -(-pieces.count() // group_pieces))
    part = F.pmod(F.xxhash64("key", "piece", "ids_crc32"), F.lit(groups)).cast("int")
    packed = pieces.withColumn("part", part).groupBy("part").applyInPandas(
        _pack(size), PIECES + ", sequence_id bigint, offset bigint")
    return packed.withColumnRenamed("key", key)
