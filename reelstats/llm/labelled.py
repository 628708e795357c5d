"""Labelled documents for training, and the held-out third that is never learned from."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: str | Column) -> Column:
    """Whether a document is kept out of training: a fixed third by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(key).cast("string") if isinstance(key, str) else key.cast("string")) % 3 == 1, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> tuple[list[str], np.ndarray]:
    """At most `per_class` texts labelled 0 and as many labelled 1, chosen by a hash of their id.

    Labels are 0 or 1; other labels, held-out rows and missing texts are left out.
    """
    known = labels.where(F.col(label).isin(0, 1) & ~held_out("doc_id")).select("doc_id", F.col(label).alias("label"))
    parts = [known.where(F.col("label") == value).dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
             for value in (0, 1)]
    chosen = parts[0].union(parts[1])
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").select(
        "doc_id", "text", "label").collect()
    rows.sort(key=lambda row: (row["doc_id"], row["text"]))
    return [row["text"] for row in rows], np.array([row["label"] for row in rows], np.int64)


def best_cut(score: np.ndarray, label: np.ndarray) -> float:
    """The score between two neighbours at which the fewest documents are on the wrong side."""
    order = np.argsort(score, kind="stable")
    score, label = score[order], label[order]
    errors = np.r_[0, np.cumsum(label)] + (1 - label).sum() - np.r_[0, np.cumsum(1 - label)]
    edges = np.r_[0, score, 1]
    gaps = np.diff(edges)
    least = np.flatnonzero(errors <= errors.min() + 1e-12)
    at = least[np.argmax(gaps[least])]
    return float(np.clip((edges[at] + edges[at + 1]) / 2, 0.01, 0.99))


def rescaled(score: np.ndarray, cut: float, onto: float) -> np.ndarray:
    """Scores from 0 to 1 stretched so that `cut` comes to lie on `onto`."""
    return np.where(score < cut, score / cut * onto, onto + (score - cut) / (1 - cut) * (1 - onto)).clip(0, 1)
