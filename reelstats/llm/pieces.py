"""Pieces of a SentencePiece model with the bytes of the text that each one stands for.

A text is first normalised by the model's own rules: at every place the longest prefix in its
compiled character map is replaced. Each replacement notes where it came from, so that the
pieces, which the library cuts from the normalised text, can be projected back.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from reelstats.llm.arrow_rows import batches_of, rows_of

BLANK = "▁"
NORMAL, BYTE = 1, 6
#: Normalised characters that are encoded at a time, where a text has blanks to cut at.
STRETCH = 1 << 16
_CUT = re.compile(f"(?<=[^{BLANK}])(?={BLANK})")


class CharacterMap:
    """The compiled map: a trie as a double array, and the texts to put in, each ended by 0.

    A unit of the array holds the distance to its children, whether it ends a prefix, and the
    byte that leads to it; the child for byte 0 holds the place of the new text.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.texts = compiled[4 + size :]

    @staticmethod
    def _children(unit: int) -> int:
        return (unit >> 10) << ((unit & 1 << 9) >> 6)

    def longest(self, data: bytes, start: int) -> tuple[int, bytes] | None:
        """The length of the longest known prefix at `start`, and what replaces it."""
        place, found = self._children(self.units[0]), None
        for end in range(start, len(data)):
            place ^= data[end]
            unit = self.units[place]
            if unit & 0x800000FF != data[end]:
                break
            place ^= self._children(unit)
            if unit >> 8 & 1:
                at = self.units[place] & 0x7FFFFFFF
                found = end + 1 - start, self.texts[at : self.texts.index(0, at)]
        return found


def _join(parts: list[tuple[int, bytes]]) -> tuple[str, np.ndarray, np.ndarray]:
    """The normalised text, and the ends of its parts there and in the source."""
    sizes = np.array([(len(new), old) for old, new in parts], np.int64).reshape(-1, 2).cumsum(axis=0)
    return b"".join(new for _, new in parts).decode(), sizes[:, 0], sizes[:, 1]


class PieceModel:
    """Normalises, encodes and decodes as the SentencePiece library does with the same file."""

    def __init__(self, proto: bytes):
        self.library = SentencePieceProcessor(model_proto=proto)
        model = ModelProto.FromString(proto)
        kinds = {piece.type for piece in model.pieces[3:]}
        if not kinds <= {NORMAL, BYTE} or BYTE not in kinds or model.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("needs a model with byte pieces, without pieces of its user's own, and blanks before words")
        rules = model.normalizer_spec
        self.map = CharacterMap(rules.precompiled_charsmap) if rules.precompiled_charsmap else None
        self.prefix, self.squeeze, self.blank = rules.add_dummy_prefix, rules.remove_extra_whitespaces, b" "
        if rules.escape_whitespaces:
            self.blank = BLANK.encode()
        rules.precompiled_charsmap = b""
        rules.add_dummy_prefix = rules.remove_extra_whitespaces = rules.escape_whitespaces = False
        self.cutter = SentencePieceProcessor(model_proto=model.SerializeToString())
        self.pieces = [bytes([int(p.piece[1:-1], 16)]) if p.type == BYTE else p.piece.encode() for p in model.pieces]
        self.sizes = np.array([len(piece) for piece in self.pieces])
        self.joins_words = any(_CUT.search(p.piece) for p in model.pieces)

    def _replaced(self, data: bytes) -> Iterator[tuple[int, bytes]]:
        """Lengths of source bytes and what replaces them; the other bytes stand for themselves."""
        at = 0
        while at < len(data):
            found = self.map.longest(data, at) if self.map else None
            found = found or (1, data[at : at + 1])
            yield found
            at += found[0]

    def normalised(self, text: str) -> tuple[str, np.ndarray, np.ndarray]:
        """The normalised text, and the ends of its parts there and in the source, in bytes."""
        data = text.encode()
        if self.map is None and not self.squeeze:
            if not data:
                return "", np.empty(0, np.int64), np.empty(0, np.int64)
            own = np.frombuffer(data, np.uint8)
            ends = np.where(own == 32, len(self.blank), 1).cumsum()
            text = text.replace(" ", self.blank.decode())
            if self.prefix:
                return self.blank.decode() + text, np.r_[0, ends] + len(self.blank), np.arange(len(data) + 1)
            return text, ends, np.arange(1, len(data) + 1)
        parts, after_blank = [], self.squeeze
        for size, new in self._replaced(data):
            if self.squeeze:
                new = new.lstrip(b" ") if after_blank else new
                after_blank = new.endswith(b" ") if new else after_blank
            parts.append((size, new.replace(b" ", self.blank)))
        for place in reversed(range(len(parts) if self.squeeze else 0)):
            size, new = parts[place]
            while new.endswith(self.blank):
                new = new.removesuffix(self.blank)
            parts[place] = size, new
            if new:
                break
        if self.prefix and any(new for _, new in parts):
            parts.insert(0, (0, self.blank))
        return _join(parts)

    def _stretches(self, text: str) -> Iterator[str]:
        start = 0
        while not self.joins_words and len(text) - start > STRETCH and (cut := _CUT.search(text, start + STRETCH)):
            yield text[start : cut.start()]
            start = cut.start()
        yield text[start:]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and the first byte and the end of the source bytes that each piece stands for.

        A piece covers all that was replaced by what it holds, also if it holds only a part. The
        blank put before a text covers nothing.
        """
        text, new, old = self.normalised(text)
        parts = [np.array(self.cutter.encode(part), np.int32) for part in self._stretches(text)]
        ids = np.concatenate(parts)
        ends = self.sizes[ids].cumsum()
        source = np.r_[0, old]
        return (ids, source[np.searchsorted(new, ends - self.sizes[ids], side="right")],
                source[np.searchsorted(new, ends, side="left") + 1] if len(ids) else ends)

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist())


@cache
def _loaded(proto: bytes) -> PieceModel:
    return PieceModel(proto)


ENCODED = "ids binary, starts array<int>, ends array<int>"
#: Tokens that leave a task at a time.
PORTION = 1 << 20


def encode_documents(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text",
                     begin: bool = True, end: bool = True) -> DataFrame:
    """For each row of `docs`: `key, ids, starts, ends`.

    `ids` are unsigned 32-bit numbers, little-endian, with the model's begin and end ids if
    wanted; piece i stands for the bytes starts[i] to ends[i] of the text in UTF-8. `model` is the
    path of a model file on Spark's driver. Whole texts are encoded, long ones in stretches cut at
    blanks. Missing texts count as empty; repeated rows and missing keys are returned as they
    come; other columns are ignored.
    """
    proto = Path(model).read_bytes()
    kind = docs.schema[key].dataType
    schema = StructType([StructField("key", kind), *StructType.fromDDL(ENCODED)])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _loaded(proto)
        first, last = ([number] if wanted else [] for wanted, number in (
            (begin, pieces.library.bos_id()), (end, pieces.library.eos_id())))

        def encoded() -> Iterator[tuple]:
            for name, given in rows_of(batches):
                ids, starts, ends = pieces.encode(given or "")
                size = [len((given or "").encode())]
                yield (name, np.r_[first, ids, last].astype("<u4").tobytes(),
                       np.r_[[0] * len(first), starts, size * len(last)].astype(np.int32),
                       np.r_[[0] * len(first), ends, size * len(last)].astype(np.int32))

        return batches_of(encoded(), schema, weight=lambda row: len(row[2]), limit=PORTION)

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)


def decode_documents(encoded: DataFrame, model: str) -> DataFrame:
    """The rows of `encoded` with the `decoded` text of their `ids`, as the library gives it."""
    proto = Path(model).read_bytes()

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = _loaded(proto)
        for ids in batches:
            yield pd.Series([pieces.decode(np.frombuffer(own, "<u4")) for own in ids], dtype=object)

    return encoded.withColumn("decoded", decoded("ids"))
