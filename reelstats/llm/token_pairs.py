"""How the tokens of two tokenizers cover the same texts, and which pairs of tokens go together.

Pairs of overlapping tokens are counted over the whole corpus: a minimal perfect hash numbers the
distinct pairs, tasks count documents in dense vectors under these numbers, and the vectors are
summed in a tree. A second pass aligns every document again and looks its pairs up.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from functools import cache, reduce
from itertools import chain
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from tiktoken import Encoding

from reelstats.llm.arrow_rows import batches_of, rows_of
from reelstats.llm.perfect_hash import PerfectHash
from reelstats.llm.pieces import BLANK, PieceModel
from reelstats.llm.tables import saved

#: Distinct pairs that are looked up in one pass: 16 bytes of each worker's memory for each.
MAX_PAIRS = 8_000_000
#: Bytes of text aligned at a time, characters of remembered words, and pairs a task counts at a time.
PORTION, REMEMBERED, COUNTED = 1 << 20, 6 << 20, 1 << 20
#: Entries of a part of a vector, and vectors summed at a time.
PART, FAN_IN = 1 << 16, 32
#: How byte-level tokenizers part a text before they join bytes.
_PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LETTER = "A-Za-zÀ-ÖØ-öø-ɏ"
#: Where neither tokenizer ever joins characters: before a blank or line feed between visible
#: characters, behind such a line feed, and between a letter and a punctuation mark.
_CUT = re.compile(rf"(?<=\S)(?= \S)|(?<=\S)(?=\n\S)|(?<=\S\n)(?=\S)|(?<=[{_LETTER}])(?=[.,;:!?])")

#: White space besides blanks and line feeds, and characters that mean something here.
_ODD = re.compile("[\0\t\v-\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


def _byte_of_letter() -> dict[str, int]:
    """Byte-level tokenizers write visible bytes as themselves and the others as letters from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [code for code in range(256) if code not in visible]
    return {chr(code): code for code in visible} | {chr(256 + i): code for i, code in enumerate(others)}


def _byte_encoding(tokenizer: str) -> tuple[Encoding, list[bytes]]:
    """A byte-level tokenizer file as an encoding that ranks merges by their ids, and each id's bytes."""
    given, codes = json.loads(tokenizer), _byte_of_letter()
    vocabulary, merges = given["model"]["vocab"], given["model"]["merges"]
    numbers = [vocabulary["".join(merge if isinstance(merge, list) else merge.split(" "))] for merge in merges]
    if numbers != sorted(numbers) or given["normalizer"] or given["pre_tokenizer"]["type"] != "ByteLevel":
        raise ValueError("needs a byte-level tokenizer whose ids follow the order of its merges")
    special = {token["content"] for token in given["added_tokens"]}
    held = {number: bytes(map(codes.__getitem__, name)) for name, number in vocabulary.items() if name not in special}
    return (Encoding("bytes", pat_str=_PARTS, mergeable_ranks={name: number for number, name in held.items()}, special_tokens={}),
            [held.get(number, b"") for number in range(max(held) + 1)])


def _words(text: str) -> list[str]:
    """Parts of a blank and the text, cut only where neither tokenizer joins characters. A part is
    written without its blank; one that does not begin with a blank begins with a line feed or
    has a zero in front."""
    if (text[0] in " \n" or text[-1] == " " or text.endswith("\n\n") or "  " in text or " \n" in text or "\n " in text
            or "\n\n\n" in text or _ODD.search(text)):
        return ["\0" + part for part in _CUT.split(" " + text)]
    return text.replace("\n", " \n").split(" ")


def _text_of(word: str) -> str:
    return word[1:] if word.startswith("\0") else word if word.startswith("\n") else " " + word


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]][: len(values)]]


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    counts = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int64, counts.sum()), counts


def _names(size: int, last: str) -> np.ndarray:
    """For each id its text before another id of the group, then its text as the last one."""
    return np.array([f"{i}," for i in range(size)] + [f"{i}{last}" for i in range(size)], object)


class Aligner:
    """Aligns words, each once as long as it is remembered.

    For each word number, `sizes` holds the numbers of its A tokens, B tokens, groups and links, and
    whether the tokenizers disagree on its bytes; `groups` its groups of tokens as text. `links` holds
    the linked pairs of all words, as a * width + b, those of a word up to `ends`.
    """

    def __init__(self, byte_tokenizer: str, piece_model: bytes):
        (self.a, self.a_bytes), self.b = _byte_encoding(byte_tokenizer), PieceModel(piece_model)
        if self.b.map or self.b.squeeze or self.b.joins_words or not self.b.prefix:
            raise ValueError("needs a piece model that keeps texts as they are and puts a blank before them")
        self.b_bytes = [piece.replace(BLANK.encode(), b" ") for piece in self.b.pieces]
        if any(_CUT.search(piece.decode(errors="replace")) or b"\n" in piece[1:] for piece in self.b_bytes):
            raise ValueError("the piece model joins words with punctuation marks")
        self.a_sizes, self.b_sizes = (np.array(list(map(len, part))) for part in (self.a_bytes, self.b_bytes))
        self.width = len(self.b_bytes)
        self.a_names, self.b_names = _names(len(self.a_bytes), "|"), _names(self.width, ";")
        self.number: dict[str, int] = {}
        self.sizes, self.links, self.ends = np.empty((0, 5), np.int32), np.empty(0, np.int64), np.zeros(1, np.int64)
        self.groups: list[str] = []
        self.uses, self.held = np.empty(0, np.int32), 0

    def _forget(self, least_uses: int) -> None:
        """Keeps the words used at least so often since the last time, if they fill at most half of the room."""
        kept = np.flatnonzero(self.uses >= least_uses)
        words = list(self.number)
        words = [words[place] for place in kept]
        self.held = sum(map(len, words))
        if self.held > REMEMBERED // 2:
            return self._forget(4 * least_uses)
        self.links = self.links_of(kept)[0]
        self.number, self.sizes = {word: place for place, word in enumerate(words)}, self.sizes[kept]
        self.ends = np.r_[0, self.sizes[:, 3].cumsum(dtype=np.int64)]
        self.groups, self.uses = [self.groups[place] for place in kept], np.zeros(len(kept), np.int32)

    def words(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the words of all texts, and how many each text has. They hold until the next call."""
        if self.held > REMEMBERED:
            self._forget(2)
        split = [_words(text) if text else [] for text in texts]
        new = [word for word in set(chain.from_iterable(split)) if word not in self.number]
        if new:
            self._learn(new)
        counts = np.fromiter(map(len, split), np.int64, len(split))
        words = np.fromiter(map(self.number.__getitem__, chain.from_iterable(split)), np.int64, counts.sum())
        self.uses += np.bincount(words, minlength=len(self.uses)).astype(np.int32)
        return words, counts

    def _learn(self, words: list[str]) -> None:
        self.number.update(zip(words, range(len(self.number), len(self.number) + len(words))))
        self.held += sum(map(len, words))
        texts = list(map(_text_of, words))
        a = list(map(self.a.encode_ordinary, texts))
        b = self.b.cutter.encode([text.replace(" ", BLANK) for text in texts], num_threads=1)
        odd = np.zeros(len(words), np.int64)
        if not self._covered(texts, a, b):
            for place, text in enumerate(texts):
                if not self._covered([text], a[place : place + 1], b[place : place + 1]):
                    odd[place], a[place], b[place] = 1, [], []
        sizes, links, groups = self._aligned(a, b)
        self.sizes = np.concatenate([self.sizes, np.column_stack([sizes, odd]).astype(np.int32)])
        self.links = np.concatenate([self.links, links])
        self.ends = np.concatenate([self.ends, self.ends[-1] + sizes[:, 3].cumsum()])
        self.groups += groups
        self.uses = np.concatenate([self.uses, np.zeros(len(words), np.int32)])

    def _covered(self, texts: list[str], *lists: list[list[int]]) -> bool:
        """Whether the tokens of both tokenizers hold the bytes of the texts, one text after another."""
        data, sizes = "".join(texts).encode(), [len(text.encode()) for text in texts]
        for ids, table, lengths in zip(lists, (self.a_bytes, self.b_bytes), (self.a_sizes, self.b_sizes)):
            flat, counts = _flat(ids)
            if b"".join(map(table.__getitem__, flat.tolist())) != data:
                return False
            if (np.diff(np.r_[0, lengths[flat].cumsum()][counts.cumsum()], prepend=0) != sizes).any():
                return False
        return True

    def _aligned(self, a_lists: list[list[int]], b_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """Between two neighbouring ends of tokens lies one pair of tokens that share bytes."""
        (a, a_count), (b, b_count) = _flat(a_lists), _flat(b_lists)
        a_end, b_end = self.a_sizes[a].cumsum(), self.b_sizes[b].cumsum()
        ends = _distinct(np.r_[a_end, b_end])
        in_a, in_b = np.searchsorted(a_end, ends), np.searchsorted(b_end, ends)
        common = ends[(a_end[in_a] == ends) & (b_end[in_b] == ends)]
        word_end = np.r_[0, a_end][a_count.cumsum()]
        per_word = lambda places: np.diff(np.searchsorted(places, word_end, side="right"), prepend=0)
        a_group, b_group = np.searchsorted(common, a_end), np.searchsorted(common, b_end)
        order = np.argsort(np.r_[2 * a_group, 2 * b_group + 1], kind="stable")
        names = np.r_[self.a_names[a + len(self.a_bytes) * (a_end == common[a_group])],
                      self.b_names[b + self.width * (b_end == common[b_group])]][order].tolist()
        last = (a_count + b_count).cumsum().tolist()
        return (np.column_stack([a_count, b_count, per_word(common), per_word(ends)]), a[in_a] * self.width + b[in_b],
                ["".join(names[start:end]) for start, end in zip([0] + last, last)])

    def links_of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The links of the given words in order, and the place of the word that each belongs to."""
        counts = self.sizes[words, 3].astype(np.int64)
        word = np.repeat(np.arange(len(words)), counts)
        return self.links[np.arange(len(word)) + (self.ends[words] - counts.cumsum() + counts)[word]], word


@cache
def _aligner(byte_tokenizer: str, piece_model: bytes) -> Aligner:
    return Aligner(byte_tokenizer, piece_model)


def _portions(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple, ...]]:
    """Columns of about PORTION bytes of text, or one longer text; the text is the last column."""
    part, size = [], 0
    for row in rows_of(batches):
        part.append(row)
        size += len(row[-1] or "")
        if size >= PORTION:
            yield tuple(zip(*part))
            part, size = [], 0
    if part:
        yield tuple(zip(*part))


class PairTable:
    """Document counts of pairs, looked up by perfect hash, and the highest count of each A token."""

    def __init__(self, keys: np.ndarray, width: int):
        self.hash, self.width = PerfectHash(keys), width
        self.keys = np.empty(len(keys), np.int64)
        self.keys[self.hash.numbers(keys)] = keys

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each pair, or -1 for pairs that are not in the table."""
        numbers = self.hash.numbers(keys)
        return np.where(self.keys[numbers] == keys, numbers, -1) if len(self.keys) else np.full(len(keys), -1)

    def fill(self, counts: np.ndarray) -> None:
        self.counts, tokens = np.append(counts, 0), self.keys // self.width
        self.best = np.zeros(int(tokens.max(initial=0)) + 1, np.int64)
        np.maximum.at(self.best, tokens, counts)

    def scores(self, keys: np.ndarray) -> np.ndarray:
        """For each pair, whether its count is its A token's highest, and the count; 0 and 0 for unknown pairs."""
        numbers = self.numbers(keys)
        counts = self.counts[numbers]
        return np.column_stack([(numbers >= 0) & (counts == self.best[np.minimum(keys // self.width, len(self.best) - 1)]), counts])


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, place = np.unique(np.concatenate([part[0] for part in parts]), return_inverse=True)
    return keys, np.bincount(place, np.concatenate([part[1] for part in parts]), len(keys)).astype(np.int64)


def _counted(docs: DataFrame, tools: tuple[str, bytes]) -> DataFrame:
    """`pair, docs`: how many documents hold a pair, from each task for itself."""
    fields = StructType.fromDDL("pair bigint, docs bigint")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, parts = _aligner(*tools), []
        pairs = len(aligner.a_bytes) * aligner.width
        for (texts,) in _portions(batches):
            words, counts = aligner.words(texts)
            doc = np.repeat(np.arange(len(texts)), counts)
            whole = np.bincount(doc, aligner.sizes[words, 4], len(texts)) == 0
            held = _distinct(doc[whole[doc]] * len(aligner.sizes) + words[whole[doc]])
            links, word = aligner.links_of(held % len(aligner.sizes))
            found = _distinct((held // len(aligner.sizes))[word] * pairs + links) % pairs
            parts.append((found, np.ones(len(found))))
            if sum(len(part[0]) for part in parts) > 4 * COUNTED:
                parts = [_merged(parts)]
                if len(parts[0][0]) > COUNTED:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, parts.pop())), names=fields.names)
        if parts:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, _merged(parts))), names=fields.names)

    return saved(docs.select("text").mapInArrow(run, fields), "counted-pairs")


def _summed(counted: DataFrame, table: PairTable) -> np.ndarray:
    """The counts of a table's pairs in the order of their numbers, summed as dense vectors."""
    size, shared = len(table.keys), counted.sparkSession.sparkContext.broadcast(table)
    fields = StructType.fromDDL("member int, part int, counts binary")

    def dense(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector, member = np.zeros(size + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            np.add.at(vector, shared.value.numbers(batch.column(0).to_numpy()), batch.column(1).to_numpy())
        parts = ((number, vector[start : min(start + PART, size)]) for number, start in enumerate(range(0, size, PART)))
        yield from batches_of(((member, number, part.tobytes()) for number, part in parts if part.any()), fields, limit=64)

    def add(key: tuple[Any, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for row in rows_of(batches):
            total = total + np.frombuffer(row[2], np.int64)
        yield from batches_of([(key[1].as_py(), key[0].as_py(), total.tobytes())], fields)

    vectors = saved(counted.mapInArrow(dense, fields), "count-vectors")
    members = (vectors.agg(F.max("member")).first()[0] or 0) + 1
    while True:
        vectors = vectors.groupBy("part", F.floor(F.col("member") / FAN_IN).cast("int").alias("group")).applyInArrow(add, fields)
        members = -(-members // FAN_IN)
        if members == 1:
            break
    total = np.zeros(size, np.int64)
    for _, part, counts in vectors.collect():  # 8 bytes for each of at most MAX_PAIRS pairs
        total[part * PART : part * PART + len(counts) // 8] = np.frombuffer(counts, np.int64)
    shared.unpersist()
    return total


def _tables(counted: DataFrame, width: int, max_pairs: int) -> Iterator[PairTable]:
    """All pairs, in as many tables as the bound demands; pairs of one A token share a table."""
    pairs = saved(counted.select("pair").distinct(), "pairs")
    tables = max(1, -(-pairs.count() // max_pairs))
    share = F.floor(F.col("pair") / width) % tables
    for number in range(tables):
        own = pairs.where(share == number).toArrow().column("pair").to_numpy()
        table = PairTable(own, width)
        table.fill(_summed(counted.where(share == number), table))
        yield table


def _looked_up(docs: DataFrame, tools: tuple[str, bytes], table: PairTable, key: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(table)
    fields = StructType([StructField("key", docs.schema[key].dataType), *StructType.fromDDL(
        "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string")])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*tools)

        def rows() -> Iterator[tuple]:
            for keys, texts in _portions(batches):
                words, counts = aligner.words(texts)
                used, place = np.unique(words, return_inverse=True)
                links, word = aligner.links_of(used)
                scores = [np.bincount(word, column, len(used)).astype(np.int64) for column in shared.value.scores(links).T]
                totals = np.zeros((len(words) + 1, 7), np.int64)
                np.cumsum(np.column_stack([aligner.sizes[used], *scores])[place], axis=0, out=totals[1:])
                ends = np.r_[0, counts.cumsum()]
                groups = list(map(aligner.groups.__getitem__, words.tolist()))
                for name, start, end, (*four, odd, best, count) in zip(keys, ends.tolist(), ends[1:].tolist(), (totals[ends[1:]] - totals[ends[:-1]]).tolist()):
                    if odd or start == end:
                        yield name, *[0] * 6, ""
                    else:
                        yield name, *four, best, count, hashlib.sha256("".join(groups[start:end])[:-1].encode()).hexdigest()

        return batches_of(rows(), fields)

    return docs.select(key, "text").mapInArrow(run, fields)


def aligned_tokens(docs: DataFrame, byte_tokenizer: str, piece_model: str, key: str = "doc_id", text: str = "text",
                   max_pairs: int = MAX_PAIRS) -> DataFrame:
    """For each row of `docs`: `key, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`.

    A blank and the text are cut by a byte-level tokenizer (A) and a piece model (B), both files
    on Spark's driver; strings of special tokens are plain text. Byte offsets where tokens of both
    end cut them into groups. Each A and B token that share bytes are linked. The count of a pair
    of ids is the number of rows that hold it linked; `n_best` links have the highest count of
    their A id, and `count_sum` adds up the counts of all links. `groups_sha256` is the digest of the
    groups' ids, written `a1,a2|b1;a3|b2`.

    Missing and empty texts, and those that a tokenizer does not cover byte by byte, have zeros and
    an empty digest. Repeated rows count each; other columns are ignored. Beyond `max_pairs`
    distinct pairs, they are looked up in several passes.
    """
    tools = Path(byte_tokenizer).read_text(), Path(piece_model).read_bytes()
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    width = len(_aligner(*tools).b_bytes)
    tables = list(_tables(_counted(docs, tools), width, max_pairs))
    if len(tables) == 1:
        return _looked_up(docs, tools, tables[0], "key").withColumnRenamed("key", key)
    rows = saved(docs.withColumn("row", F.monotonically_increasing_id()), "numbered")
    passes = reduce(DataFrame.union, [_looked_up(rows, tools, table, "row") for table in tables])
    same = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    totals = passes.groupBy("key", *same).agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return rows.select("row", F.col("key").alias("name")).join(totals, F.col("row") == F.col("key")).select(
        F.col("name").alias(key), *same[:4], "n_best", "count_sum", "groups_sha256")
