"""Finds benchmark passages in documents, also edited ones.

Random walks over item-sized windows of the texts are looked up among those over the items (see
`random_walks`). Where they agree, the edit distance of a piece of the item is computed, and
where that is small, that of the whole item. So every reported passage is within the allowed
number of edits, while one with very many edits may be missed.

Items too short for such walks are searched exactly. An item is cut into pieces. As the edits
are shared out among the pieces, at least one has no more than its share. Wherever enough of a
piece's short character runs occur close together, its edit distance is computed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import zip_longest

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.random_walks import SLICE as WALKS
from reelstats.llm.random_walks import WalkTable

BLANK, END = 32, 0
#: Bytes of a piece, at most 64, and of the runs that are counted.
PIECE, RUN = 64, 4
TABLE_BITS = 14
#: Runs are counted by blocks of so many bytes; a strip is a stretch of at most so many blocks.
BLOCK, STRIP_BLOCKS = 8, 32
#: Bytes of text searched at a time, and strips compared at a time.
SLICE, BATCH_STRIPS = 1 << 16, 1 << 12
#: Bytes of the short and of the other items compared in one pass over the documents.
SHORT_PASS_BYTES, PASS_BYTES = 150_000, 2_000_000
#: Items of fewer bytes are short.
SHORT = 64
#: Edits that a piece found by a walk may have beyond its share.
SPARE = 4
_CODES = np.arange(256)
_KEPT = np.where((_CODES >= 97) & (_CODES <= 122) | (_CODES >= 48) & (_CODES <= 57) | (_CODES >= 128), _CODES, BLANK).astype(np.uint8).tobytes()


def _plain(data: bytes) -> np.ndarray:
    """Lower-case letters and digits, with one blank for anything between them."""
    kept = np.frombuffer(data.translate(_KEPT), np.uint8)
    visible = kept != BLANK
    wanted = visible.copy()
    wanted[1:] |= visible[:-1]
    return kept[wanted]


def edit_distance_within(item: bytes, text: bytes) -> int:
    """The fewest edits that turn `item` into any part of `text` (bit-parallel)."""
    masks: dict[int, int] = {}
    for place, char in enumerate(item):
        masks[char] = masks.get(char, 0) | 1 << place
    full, last = (1 << len(item)) - 1, 1 << len(item) - 1
    plus, minus, distance = full, 0, len(item)
    least = distance
    for char in text:
        match = masks.get(char, 0)
        carried = (((match & plus) + plus) ^ plus) | match | minus
        up, down = minus | ~(carried | plus) & full, plus & carried
        distance += bool(up & last) - bool(down & last)
        least = min(least, distance)
        if not least:
            break
        up, down = up << 1, down << 1
        plus = (down | ~((match | minus) | up)) & full
        minus = up & (match | minus) & full
    return least


def _runs(data: np.ndarray) -> np.ndarray:
    """A slot for the RUN bytes from each position on."""
    total = np.zeros(max(0, len(data) - RUN + 1), np.uint32)
    for offset in range(RUN):
        total = total << np.uint32(8) | data[offset : offset + len(total)]
    return (total * np.uint32(0x9E3779B1) >> np.uint32(32 - TABLE_BITS)).astype(np.int64)


class Items:
    """Benchmark items, ready to be looked for exactly."""

    slice = SLICE

    def __init__(self, strings: list[bytes], least_similarity: float):
        self.strings = strings
        self.size = np.array([len(x) for x in strings], np.int64)
        self.slack = ((1 - least_similarity) * self.size + 1e-9).astype(np.int64)
        pieces = -(-self.size // PIECE)
        self.item = np.repeat(np.arange(len(strings)), pieces)
        nth = np.arange(len(self.item)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        size, pieces = self.size[self.item], pieces[self.item]
        self.offset = size * nth // pieces
        self.length = size * (nth + 1) // pieces - self.offset
        self.share = self.slack[self.item] * self.length // size
        self.width = int((self.length + self.share).max(initial=1))
        self.least_runs = np.maximum(0, self.length - RUN + 1 - RUN * self.share).astype(np.uint8)
        #: For each piece and byte, where the byte stands in the piece; the last one is bit 63.
        self.masks = np.zeros((len(self.item), 256), np.uint64)
        self.unused = np.array([(1 << 64 - int(x)) - 1 for x in self.length], np.uint64)
        for number, (item, offset, length) in enumerate(zip(self.item, self.offset, self.length)):
            piece = np.frombuffer(strings[item], np.uint8)[offset : offset + length]
            np.bitwise_or.at(self.masks[number], piece, np.uint64(1) << np.arange(64 - length, 64).astype(np.uint64))
        self.masks |= self.unused[:, None]
        self._prepare()

    def _prepare(self) -> None:
        self.held = np.zeros((1 << TABLE_BITS, len(self.item)), np.uint8)
        for number, (item, offset, length) in enumerate(zip(self.item, self.offset, self.length)):
            self.held[_runs(np.frombuffer(self.strings[item], np.uint8)[offset : offset + length]), number] = 1

    def _strips(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pieces, and the first and last block in which a passage like them may start."""
        runs = _runs(data)
        runs = runs[: len(runs) // BLOCK * BLOCK]
        counts = np.concatenate([self.held[runs[at : at + 4096]].reshape(-1, BLOCK, len(self.item)).sum(axis=1, dtype=np.uint8)
                                 for at in range(0, len(runs), 4096)])
        blocks = -(-self.width // BLOCK) + 1
        near = counts[: len(counts) - blocks + 1].copy()
        for offset in range(1, blocks):
            near += counts[offset : offset + len(near)]
        piece, block = np.nonzero(np.ascontiguousarray((near >= self.least_runs).T))
        new = (piece[1:] != piece[:-1]) | (block[1:] - block[:-1] > blocks) | (block[1:] // STRIP_BLOCKS != block[:-1] // STRIP_BLOCKS)
        first = np.flatnonzero(np.r_[True, new][: len(piece)])
        return piece[first], block[first], block[np.r_[first[1:], len(piece)][: len(first)] - 1]

    def _within_share(self, data: np.ndarray, piece: np.ndarray, start: np.ndarray, length: np.ndarray, spare: int = 0) -> np.ndarray:
        """Whether each strip of `data`, longest first, holds its piece with at most `spare` edits
        beyond its share (bit-parallel, see `edit_distance_within`)."""
        plus, minus = ~self.unused[piece], np.zeros(len(piece), np.uint64)
        left = self.share[piece] + spare - self.length[piece]
        most, row, masks, top = left.copy(), piece * 256, self.masks.ravel(), np.uint64(63)
        active = np.searchsorted(-length, -np.arange(length[0]), side="left")
        for step, count in enumerate(active):
            p, m, rest = plus[:count], minus[:count], left[:count]
            match = masks[row[:count] + data[start[:count] + step]]
            carried = match & p
            carried += p
            carried ^= p
            match |= m
            carried |= match
            down = p & carried
            carried |= p
            up = np.invert(carried, out=carried)
            up |= m
            rest -= (up >> top).view(np.int64)
            rest += (down >> top).view(np.int64)
            np.maximum(most[:count], rest, out=most[:count])
            up <<= np.uint64(1)
            down <<= np.uint64(1)
            np.bitwise_and(up, match, out=m)
            up |= match
            np.invert(up, out=up)
            np.bitwise_or(up, down, out=p)
        return most >= 0

    def _places(self, data: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Items, and the stretches of `data` in which one of their pieces was found."""
        margin = (-(-self.width // BLOCK) + 2) * BLOCK
        padded = np.r_[data, np.full(margin + 2 * BLOCK, END, np.uint8)]
        for at in range(0, len(data), SLICE):
            part = padded[at : at + SLICE + margin + BLOCK]
            piece, first, last = self._strips(part)
            start, length = first * BLOCK, np.minimum((last - first + 1) * BLOCK + self.width, len(part) - first * BLOCK)
            order = np.argsort(-length, kind="stable")
            for begin in range(0, len(order), BATCH_STRIPS):
                some = order[begin : begin + BATCH_STRIPS]
                for one in some[self._within_share(part, piece[some], start[some], length[some])]:
                    yield int(piece[one]), at + int(start[one]), at + int(start[one] + length[one])

    def search(self, texts: Iterable[np.ndarray]) -> Iterator[tuple[int, int, int]]:
        """The number of each text, each item it holds, and the edit distance."""
        waiting, first, size = [], 0, 0
        for text in texts:
            waiting.append(text)
            size += len(text) + 1
            if size >= self.slice:
                yield from self._found(waiting, first)
                waiting, first, size = [], first + len(waiting), 0
        if waiting:
            yield from self._found(waiting, first)

    def _found(self, texts: list[np.ndarray], number: int) -> Iterator[tuple[int, int, int]]:
        data = np.concatenate([part for text in texts for part in (text, np.array([END], np.uint8))])
        borders = np.cumsum([0, *(len(text) + 1 for text in texts)])
        stretches: dict[tuple[int, int], list[tuple[int, int]]] = {}
        for piece, start, end in self._places(data):
            item = int(self.item[piece])
            before = int(self.offset[piece] + self.slack[item])
            behind = int(self.size[item] - self.offset[piece] - self.length[piece] + self.slack[item])
            for text in range(int(np.searchsorted(borders, start, side="right")) - 1, int(np.searchsorted(borders[:-1], end))):
                stretches.setdefault((text, item), []).append(
                    (max(int(borders[text]), start - before), min(int(borders[text + 1]) - 1, end + behind)))
        for (text, item), found in stretches.items():
            joined: list[list[int]] = []
            for start, end in sorted(found):
                if joined and start <= joined[-1][1]:
                    joined[-1][1] = max(end, joined[-1][1])
                else:
                    joined.append([start, end])
            distance = min(edit_distance_within(self.strings[item], data[start:end].tobytes()) for start, end in joined)
            if distance <= self.slack[item]:
                yield number + text, item, distance


class WalkedItems(Items):
    """Benchmark items of SHORT bytes or more, looked for by random walks."""

    slice = WALKS

    def _prepare(self) -> None:
        self.first_piece = np.searchsorted(self.item, np.arange(len(self.strings)))
        self.pieces = np.bincount(self.item, minlength=len(self.strings))
        self.table = WalkTable(self.strings)

    def _places(self, data: np.ndarray) -> Iterator[tuple[int, int, int]]:
        padded = np.r_[data, np.full(2 * PIECE + 2 * SPARE, END, np.uint8)]
        item, place, at = self.table.look_up(data)
        piece = self.first_piece[item] + np.minimum(place * self.pieces[item] // self.size[item], self.pieces[item] - 1)
        shift, piece = np.divmod(np.unique((at - place) * len(self.item) + piece), len(self.item))
        edits = self.share[piece] + SPARE
        start = np.maximum(0, shift + self.offset[piece] - edits)
        length = np.maximum(1, np.minimum(shift + self.offset[piece] + self.length[piece] + edits, len(padded)) - start)
        order = np.argsort(-length, kind="stable")
        for begin in range(0, len(order), BATCH_STRIPS):
            some = order[begin : begin + BATCH_STRIPS]
            for one in some[self._within_share(padded, piece[some], start[some], length[some], SPARE)]:
                yield int(piece[one]), int(start[one]), int(start[one] + length[one])


def _letters(text: str) -> np.ndarray:
    return _plain(text.lower().encode("utf-8", "surrogatepass"))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, least_similarity: float = 0.8,
                            key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document and item it holds: `key, item_id, distance, similarity`.

    Unedited copies of items are all found. Of copies with random edits in up to 15 % of their
    bytes, or one in every second word, at least nine of ten are; items under SHORT bytes are
    searched exactly. Case, punctuation and white space do not count; edits are counted in bytes of UTF-8, and the
    similarity is 1 - edits / length of the item. An item may also stand inside a longer word, so
    that texts without blanks are searched like others; items of a few letters are found in most
    documents. `benchmark` (`item_id, text`) is the query set: every task holds PASS_BYTES of it
    at a time, with one pass over `docs` for each such part, and the time grows with its length.
    Items without letters or digits, and missing texts, match nothing; items with equal texts are
    all reported; repeated rows of `docs` are reported each. Other columns are ignored.
    """
    rows = benchmark.where("text is not null").select("item_id", "text").distinct().orderBy("item_id", "text").collect()
    items = [(row["item_id"], string) for row in rows if (string := _letters(row["text"]).tobytes().strip())]
    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, item_id bigint, distance int, similarity double"
    given = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"))

    def compared(parts: list[tuple[type[Items], list[tuple[int, bytes]]]]) -> DataFrame:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            searches = [(part, kind([string for _, string in part], least_similarity)) for kind, part in parts]
            for batch in batches:
                found = [(batch["key"].iloc[row], part[i][0], distance, 1 - distance / len(part[i][1])) for part, looked_for in searches
                         for row, i, distance in looked_for.search(map(_letters, batch["text"]))]
                yield pd.DataFrame(found, columns=[key, "item_id", "distance", "similarity"])

        return given.mapInPandas(run, schema)

    short = [(Items, part) for part in _parts([item for item in items if len(item[1]) < SHORT], SHORT_PASS_BYTES)]
    other = [(WalkedItems, part) for part in _parts([item for item in items if len(item[1]) >= SHORT], PASS_BYTES)]
    passes = [compared([part for part in parts if part]) for parts in zip_longest(short, other)]
    return reduce(DataFrame.union, passes) if passes else docs.sparkSession.createDataFrame([], schema)


def _parts(items: list[tuple[int, bytes]], most: int) -> list[list[tuple[int, bytes]]]:
    """The items in order, in lists of at most so many bytes or one longer item."""
    parts: list[list[tuple[int, bytes]]] = []
    size = most
    for item in items:
        if size + len(item[1]) > most:
            parts.append([])
            size = 0
        parts[-1].append(item)
        size += len(item[1])
    return parts
