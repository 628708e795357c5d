"""Toxicity scores of whole texts by a recurrent network over overlapping windows of words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.gated_network import GatedNetwork
from reelstats.llm.labelled import best_cut, held_out, rescaled, training_texts
from reelstats.llm.text_lines import slices
from reelstats.llm.wordhash import mixed, span_hashes, word_spans

#: Documents of each class that the network is trained on.
TRAINING_DOCS = 2500
WINDOW, STRIDE, HARD_WINDOWS = 32, 16, 2
TABLE_BITS = 17
BORDER = 0.7
_CODES = np.arange(256)
#: Everything but letters becomes a blank.
_LETTERS = np.where((_CODES >= 97) & (_CODES <= 122) | (_CODES >= 128), _CODES, 32).astype(np.uint8)


class Words:
    """The words of a list of texts, as hashes of whole words and of runs of 4 and 6 bytes.

    A run may begin with the blank before its word and end with the one behind it.
    """

    def __init__(self, texts: list[bytes]):
        data = _LETTERS[np.frombuffer(b" " + b"\n".join(texts) + b" " * 8, np.uint8)]
        self.docs = len(texts)
        starts, ends = word_spans(data)
        borders = 1 + np.cumsum([0, *(len(text) + 1 for text in texts)])
        self.doc = np.searchsorted(borders, starts, side="right") - 1
        self.slots = {0: self._slot(span_hashes(data, starts, ends))}
        wide = data.astype(np.uint64)
        self.first, self.size = starts - 1, {}
        for size in (4, 6):
            runs = np.zeros(len(data) - size + 1, np.uint64)
            for offset in range(size):
                runs |= wide[offset : offset + len(runs)] << np.uint64(8 * offset)
            self.slots[size] = self._slot(mixed(runs + np.uint64(size)))
            self.size[size] = np.maximum(1, ends - starts + 3 - size)

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The slot of each run of each word, and the word it belongs to."""
        counts = self.size[size]
        word = np.repeat(np.arange(len(counts)), counts)
        return self.slots[size][np.arange(len(word)) - np.repeat(np.cumsum(counts) - counts, counts) + self.first[word]], word


def _evidence(parts: list[Words], label: np.ndarray, used: np.ndarray) -> dict[int, np.ndarray]:
    """For each slot, how much more often toxic documents hold it, as a log ratio that shrinks
    towards 0 for slots seen in few documents. Only documents marked in `used` count."""
    tables = {}
    for size in (0, 4, 6):
        seen, start = np.zeros((2, 1 << TABLE_BITS)), 0
        for part in parts:
            slot, word = (part.slots[0], np.arange(len(part.doc))) if size == 0 else part.runs(size)
            pairs = np.unique((part.doc[word] + start) * (1 << TABLE_BITS) + slot)
            pairs = pairs[used[pairs >> TABLE_BITS]]
            of = label[pairs >> TABLE_BITS]
            for value in (0, 1):
                np.add.at(seen[value], pairs[of == value] & ((1 << TABLE_BITS) - 1), 1)
            start += part.docs
        rate = (seen + 0.5) / (np.bincount(label[used], minlength=2)[:, None] + 1)
        total = seen.sum(axis=0)
        tables[size] = (np.log(rate[1] / rate[0]) * total / (total + 10)).astype(np.float32)
    return tables


def _inputs(words: Words, tables: dict[int, np.ndarray]) -> np.ndarray:
    """A row for each word: the evidence of the word, and the largest and mean of its runs."""
    columns = [tables[0][words.slots[0]]]
    for size in (4, 6):
        slot, _ = words.runs(size)
        starts = np.cumsum(words.size[size]) - words.size[size]
        values = tables[size][slot]
        if len(values):
            columns += [np.maximum.reduceat(values, starts), np.add.reduceat(values, starts) / words.size[size]]
        else:
            columns += [values, values]
    return np.stack(columns, axis=1).astype(np.float32)


def _windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the words of each window, which of them exist, and each window's document.

    Windows start every STRIDE words until one reaches the end of its document.
    """
    counts = np.bincount(words.doc, minlength=words.docs)
    number = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - WINDOW) // STRIDE)), 0)
    doc = np.repeat(np.arange(words.docs), number)
    first = np.cumsum(counts) - counts
    start = first[doc] + STRIDE * (np.arange(len(doc)) - np.repeat(np.cumsum(number) - number, number))
    place = start[:, None] + np.arange(WINDOW)
    mask = place < (first + counts)[doc][:, None]
    return np.where(mask, place, start[:, None]), mask.astype(np.float32), doc


@dataclass
class ToxicityModel:
    tables: dict[int, np.ndarray]
    network: GatedNetwork
    cut: float = BORDER

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Scores of texts, stretched so that `cut` becomes BORDER."""
        return rescaled(self.window_scores(Words(texts)), self.cut, BORDER)

    def window_scores(self, words: Words) -> np.ndarray:
        """The highest score of all windows of each text; 0 for texts without words."""
        place, mask, doc = _windows(words)
        given = self.network.project(_inputs(words, self.tables))
        best = np.zeros(words.docs)
        for at in range(0, len(doc), 4096):
            rows = slice(at, at + 4096)
            logits = self.network.logits({way: part[place[rows]] for way, part in given.items()}, mask[rows])
            np.maximum.at(best, doc[rows], 1 / (1 + np.exp(-logits.astype(np.float64))))
        return best


def _lowered(texts) -> Iterator[str]:
    return ((text or "").lower() for text in texts)


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = TRAINING_DOCS) -> ToxicityModel:
    """Learns from `labels` (`doc_id, toxic`), which mark whole documents.

    Of each training document, the network sees the windows with the strongest evidence: of
    toxic ones these hold what made them toxic, of clean ones they are the likeliest mistakes.
    """
    texts, label = training_texts(docs, labels, "toxic", per_class)
    if len(set(label.tolist())) < 2:
        raise ValueError("training needs documents labelled 0 and others labelled 1")
    parts = [Words(part) for part in slices(_lowered(texts))]
    # Words are judged by the other half of the documents, as those of unseen texts will be.
    half = np.arange(len(label)) % 2 == 0
    halves = [(_evidence(parts, label, ~side), side) for side in (half, ~half)]
    inputs, masks, targets, start = [], [], [], 0
    for part in parts:
        place, mask, doc = _windows(part)
        own = label[start : start + part.docs]
        for tables, side in halves:
            rows = _inputs(part, tables)
            strength = (rows[:, :2].max(axis=1)[place] * mask).max(axis=1)
            order = np.lexsort((-strength, doc))
            rank = np.arange(len(doc)) - np.searchsorted(doc[order], doc[order])
            wanted = (rank < np.where(own[doc[order]] == 1, 1, HARD_WINDOWS)) & side[doc[order] + start]
            chosen = order[wanted]
            inputs.append(rows[place[chosen]])
            masks.append(mask[chosen])
            targets.append(own[doc[chosen]])
        start += part.docs
    network = GatedNetwork(inputs[0].shape[2]).fit(np.concatenate(inputs), np.concatenate(masks), np.concatenate(targets))
    network = network.as_type(np.float32)
    scores = [np.concatenate([ToxicityModel(tables, network).window_scores(part) for part in parts]) for tables, _ in halves]
    # The mean of both halves keeps what they agree on and weakens what one holds by chance.
    tables = {size: (halves[0][0][size] + halves[1][0][size]) / 2 for size in halves[0][0]}
    return ToxicityModel(tables, network, best_cut(np.where(half, *scores), label))


def toxicity_scores(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row of `docs`: `key, held_out, score, predicted`.

    All windows of the whole text are scored and the highest counts; `predicted` is 1 from 0.7.
    Texts without letters, and missing ones, score 0. Repeated rows are scored alike; other
    columns are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = [model.scores(part) for part in slices(_lowered(batch["text"]))]
            yield pd.DataFrame({"key": batch["key"], "score": np.concatenate([*scores, np.empty(0)])})

    scored = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(
        run, f"key {docs.schema[key].dataType.simpleString()}, score double")
    return scored.select(F.col("key").alias(key), held_out("key").alias("held_out"), "score",
                         (F.col("score") >= BORDER).cast("int").alias("predicted"))
