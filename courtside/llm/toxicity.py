"""Severity of abuse in text by cumulative-link ordinal regression on the words of a document.

Severity is a grade from 0 (none) up. One weight per word stem is shared by
all grades, and ordered thresholds on the sum of a document's weights separate
them. Weights are at least zero and mostly zero: words can only add severity,
and a long clean text gathers none.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from courtside.llm.quality_classifier import held_out
from courtside.llm.samples import labelled_sample
from courtside.llm.words import MARKS, pieces, span_hashes, split
from courtside.sources.tables import read_table

#: A word counts by its first bytes, so that inflected forms share weights, and whole.
STEMS = (4, 5, 6, 1 << 20)
GRADES = 4


class SeverityModel(NamedTuple):
    """Hashes of stems in ascending order, their weights, and the thresholds between grades."""

    stems: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def stems(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct lower-cased stems as text numbers and hashes, or as places in ``known``."""
    words = split(pa.compute.utf8_lower(texts), MARKS)
    text = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    rows, found = [], []
    if known is not None:
        likely = np.zeros(1 << 16, bool)
        likely[known & np.uint64(0xFFFF)] = True
    for size in STEMS:
        hashes = span_hashes(words.data, words.first, np.minimum(words.last, words.first + size))
        row = text
        if known is not None:
            maybe = np.flatnonzero(likely[hashes & np.uint64(0xFFFF)])
            place = np.searchsorted(known, hashes[maybe]) % max(1, len(known))
            same = known[place] == hashes[maybe] if len(known) else np.zeros(len(maybe), bool)
            hashes, row = place[same].astype(np.uint64), text[maybe[same]]
        rows.append(row)
        found.append(hashes)
    row, hashes = np.concatenate(rows), np.concatenate(found)
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    fresh = np.append(True, (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1]))[: len(row)]
    return row[fresh], hashes[fresh]


def at_least(sums: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Chance of every grade from 1 up, or a higher one: one column per threshold."""
    return 1 / (1 + np.exp(np.clip(thresholds - sums[:, None], -30, 30)))


def fit_links(row: np.ndarray, column: np.ndarray, grade: np.ndarray, size: int, sparsity: float = 5e-5, rounds: int = 800) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of a cumulative logit by accelerated proximal descent.

    ``row`` and ``column`` list the stems of each text; ``grade`` has every
    value from 0 to its largest.
    """
    count, top = len(grade), int(grade.max())
    shares = np.array([(grade > k).mean() for k in range(top)])
    thresholds = -np.log(shares / (1 - shares))
    weights = np.zeros(size)
    ahead, ahead_thresholds, pace = weights, thresholds, 1.0
    length = np.ones(size)
    for _ in range(20):  # largest curvature of the loss
        length = np.bincount(column, np.bincount(row, length[column], count)[row], size)
        curve = np.linalg.norm(length) or 1.0
        length /= curve
    step = 1 / (0.25 * curve / count + 1)
    for _ in range(rounds):
        over = at_least(np.bincount(row, ahead[column], count), ahead_thresholds)
        edge = np.hstack([np.ones((count, 1)), over, np.zeros((count, 1))])
        low, high = edge[np.arange(count), grade], edge[np.arange(count), grade + 1]
        slope = (low + high - 1) / count
        chance = np.maximum(low - high, 1e-12) * count
        moved = np.zeros(top + 2)
        np.add.at(moved, grade, low * (1 - low) / chance)
        np.add.at(moved, grade + 1, -high * (1 - high) / chance)
        new = np.maximum(0, ahead - step * (np.bincount(column, slope[row], size) + sparsity))
        new_thresholds = np.maximum.accumulate(ahead_thresholds - step * moved[1:-1])
        next_pace = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        push = (pace - 1) / next_pace
        ahead, ahead_thresholds = new + push * (new - weights), np.maximum.accumulate(new_thresholds + push * (new_thresholds - thresholds))
        weights, thresholds, pace = new, new_thresholds, next_pace
    return weights, thresholds


def fit_severity(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = 3000, max_bytes: int = 20_000) -> SeverityModel:
    """Learn severity from texts labelled 1 (toxic) or 0.

    The sample holds up to ``per_class`` texts of each label, of at most
    ``max_bytes`` each. Labels don't grade the toxic texts, so these are
    graded from 1 to ``GRADES`` - 1 by how many of their stems hardly occur in
    others. Without both labels no text has any severity.
    """
    sample = labelled_sample(docs, labels, label, per_class, max_bytes)
    toxic = sample.label.to_numpy() == 1
    if not len(sample) or toxic.all() or not toxic.any():
        return SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.full(GRADES - 1, 30.0))
    row, hashes = stems(pa.array(sample.text, pa.string()))
    names, column = np.unique(hashes, return_inverse=True)
    inside = np.bincount(column[toxic[row]], minlength=len(names))
    outside = np.bincount(column[~toxic[row]], minlength=len(names))
    share, other = inside / toxic.sum(), outside / (~toxic).sum()
    spread = np.sqrt((share * (1 - share) + 1e-9) / toxic.sum() + (other * (1 - other) + 1e-9) / (~toxic).sum())
    marks = (inside >= 3) & (share - other > 3 * spread)
    telling = marks & (inside >= 20 * outside * toxic.sum() / (~toxic).sum())
    many = np.bincount(row, telling[column], len(sample))
    cuts = np.unique(np.quantile(many[toxic], np.arange(1, GRADES - 1) / (GRADES - 1)))
    grade = np.where(toxic, 1 + (many[:, None] > cuts).sum(axis=1), 0)
    grade = np.unique(grade, return_inverse=True)[1]
    used = marks[column]
    place = np.cumsum(marks) - 1
    weights, thresholds = fit_links(row[used], place[column[used]], grade, int(marks.sum()))
    kept = weights > 0
    return SeverityModel(names[marks][kept], weights[kept], thresholds)


def with_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Score whole texts: ``doc_id``, ``expected_severity``, ``severity`` (the likeliest grade) and ``toxic``.

    ``toxic`` tells whether any severity is likelier than none. A null or
    empty text counts as one without words.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            row, place = stems(piece.column("text"), model.stems)
            over = at_least(np.bincount(row, model.weights[place.astype(int)], piece.num_rows), model.thresholds)
            chances = -np.diff(np.hstack([np.ones((len(over), 1)), over, np.zeros((len(over), 1))]), axis=1)
            columns = {"doc_id": piece.column("doc_id"), "expected_severity": over.sum(axis=1)}
            columns |= {"severity": chances.argmax(axis=1).astype(np.int32), "toxic": over[:, 0] > 0.5}
            yield pa.RecordBatch.from_pydict(columns)

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, expected_severity double, severity int, toxic boolean")


def document_severity(spark: SparkSession, root: str) -> DataFrame:
    """Severity of abuse in every document, learnt from the labels of four fifths of them."""
    docs = read_table(spark, root, "documents")
    return with_severity(docs, fit_severity(docs, read_table(spark, root, "labels").where(~held_out())))
