"""Quality of documents from the labels of their lines.

Two uses of the same conditional random field: `QualityRules` decide by the most probable
labels (content or boilerplate) which documents to keep; `quality_scores` weighs each line's
probability of being good by its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.labelled import best_cut, held_out, rescaled, training_texts
from reelstats.llm.line_crf import LineCrf, fit_line_crf
from reelstats.llm.text_lines import Lines, slices

#: Documents of each class that the field is trained on.
TRAINING_DOCS = 1500


def fit_lines(docs: DataFrame, labels: DataFrame, per_class: int = TRAINING_DOCS) -> tuple[LineCrf, float]:
    """The field, and the share of good text that separates good from bad documents best,
    learned from `labels` (`doc_id, quality`)."""
    texts, label = training_texts(docs, labels, "quality", per_class)
    if len(set(label.tolist())) < 2:
        raise ValueError("training needs documents labelled 0 and others labelled 1")
    parts = [Lines(part) for part in slices(texts)]
    first = np.cumsum([0, *(part.docs for part in parts)])
    doc = np.concatenate([part.doc + start for part, start in zip(parts, first)])
    crf = fit_line_crf(np.concatenate([part.features() for part in parts]), doc, label)
    return crf, best_cut(np.concatenate([good_share(crf, part) for part in parts]), label)


def good_share(crf: LineCrf, lines: Lines) -> np.ndarray:
    """For each document, its lines' probability of being good, weighted by length."""
    weight = lines.chars + 1e-6
    good = crf.marginals(lines.features(), lines.doc)[0][:, 1]
    return lines.per_doc(good * weight) / lines.per_doc(weight)


def _apply(measure):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            start = 0
            for part in slices(batch["text"]):
                keys = batch["key"].iloc[start : start + len(part)].reset_index(drop=True)
                yield pd.concat([keys, measure(Lines(part))], axis=1)
                start += len(part)

    return run


@dataclass
class QualityRules:
    """The base rules reject texts with fewer than `least_words` words or with more than
    `repeat_percent` of their words in five-word runs that occur again. Of the rest, a text is
    kept if the lines that the field labels as content hold at least `content_share` of its
    visible characters."""

    crf: LineCrf
    least_words: int = 10
    repeat_percent: int = 20
    content_share: float = 0.5

    def judge(self, lines: Lines) -> pd.DataFrame:
        counts = {name: lines.per_doc(of_lines).astype(np.int64) for name, of_lines in (
            ("n_words", lines.words), ("word_chars", lines.chars), ("n_symbols", lines.symbols),
            ("n_dup_lines", lines.repeated), ("n_repeat_words", lines.repeated_words))}
        words = counts["n_words"]
        failed = (words < self.least_words) | (100 * counts["n_repeat_words"] > self.repeat_percent * words)
        content = self.crf.best_labels(lines.features(), lines.doc)
        share = lines.per_doc(content * lines.chars) / np.maximum(counts["word_chars"], 1)
        return pd.DataFrame({**counts, "base_failed": failed, "kept": ~failed & (share >= self.content_share), "content_share": share})


def quality_verdicts(docs: DataFrame, rules: QualityRules, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row of `docs`: `key, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, content_share`.

    Missing and empty texts have no words and are rejected. Repeated rows are judged alike;
    other columns are ignored.
    """
    judged = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(
        _apply(rules.judge), f"key {docs.schema[key].dataType.simpleString()}, n_words bigint, word_chars bigint, "
        "n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean, content_share double")
    return judged.withColumnRenamed("key", key)


def keep_good_documents(docs: DataFrame, rules: QualityRules, text: str = "text") -> DataFrame:
    """The rows of `docs` that the rules keep, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [rules.judge(Lines(part))["kept"].to_numpy() for part in slices(batch.column(text).to_pylist())]
            yield batch.filter(pa.array(np.concatenate([*kept, np.zeros(0, bool)])))

    return docs.mapInArrow(run, docs.schema)


def quality_scores(docs: DataFrame, crf: LineCrf, cut: float, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row of `docs`: `key, held_out, score, predicted`.

    The score is the share of good text, stretched so that `cut` becomes 0.5, the border of
    `predicted`. An empty or missing text is scored as one empty line. Repeated rows are scored
    alike; other columns are ignored.
    """

    def measure(lines: Lines) -> pd.DataFrame:
        return pd.DataFrame({"score": rescaled(good_share(crf, lines), cut, 0.5)})

    scored = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(
        _apply(measure), f"key {docs.schema[key].dataType.simpleString()}, score double")
    return scored.select(F.col("key").alias(key), held_out("key").alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
