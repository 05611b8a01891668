"""Text quality from compression: which of two dictionaries shortens a text more, one of good or one of bad texts."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from courtside.llm.samples import labelled_sample
from courtside.sources.tables import read_table

LEVEL = 3
DICTIONARY_BYTES = 110_000
BLOCK = 512
REJECT_BELOW = 0.3


class QualityModel(NamedTuple):
    """Two dictionaries and the line that turns a size difference into log-odds of good quality."""

    good: bytes
    bad: bytes
    slope: float
    offset: float


def _dictionary(texts: list[bytes]) -> bytes:
    parts = [text[i : i + BLOCK] for text in texts for i in range(0, len(text), BLOCK)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, parts, level=LEVEL).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from: use all of it
        return b"".join(parts)[-DICTIONARY_BYTES:]


class SizeDifference:
    """Bytes that the good dictionary saves over the bad one, per byte of text."""

    def __init__(self, good: bytes, bad: bytes):
        self.compressors = []
        for data in (good, bad):
            held = zstandard.ZstdCompressionDict(data)
            held.precompute_compress(level=LEVEL)
            self.compressors.append(
                zstandard.ZstdCompressor(level=LEVEL, dict_data=held, write_content_size=False, write_checksum=False, write_dict_id=False)
            )

    def __call__(self, text: str | None) -> float:
        """The whole text counts, block by block, so that the dictionaries serve its end as well as its start."""
        data = (text or "").encode()
        blocks = [data[i : i + BLOCK] for i in range(0, len(data), BLOCK)]
        good, bad = (sum(len(x) for x in map(c.compress, blocks)) for c in self.compressors)
        return (bad - good) / max(1, len(data))


def _calibrate(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a damped logistic regression on one feature, classes weighed evenly, by Newton's method."""
    scale = values.std() or 1.0
    x = np.stack([values / scale, np.ones(len(values))], 1)
    # Targets drawn in from 0 and 1 keep the slope finite on separable samples.
    ones = labels.sum()
    y = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2))
    weight = np.where(labels == 1, 0.5 / ones, 0.5 / (len(labels) - ones)) * len(labels)
    w = np.zeros(2)
    damping = np.diag([1e-3, 1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + damping, x.T @ (weight * (y - p)) - damping @ w)
        w += np.clip(step, -2, 2)
    return float(w[0] / scale), float(w[1])


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = 4000, max_bytes: int = 20_000) -> QualityModel:
    """Build the dictionaries from half of a bounded sample of labelled texts and calibrate on the other half.

    The sample holds up to ``per_class`` texts of each class, of at most
    ``max_bytes`` each. The calibration weighs the classes evenly. Without
    both classes every text scores the share of good labels (0.5 without any).
    """
    sample = labelled_sample(docs, labels, label, per_class, max_bytes)
    texts = {q: [text.encode() for text in sample.text[sample.label == q] if text] for q in (0, 1)}
    if min(len(texts[0]), len(texts[1])) < 2:
        share = (len(texts[1]) + 1) / (len(texts[0]) + len(texts[1]) + 2)
        return QualityModel(b"", b"", 0.0, float(np.log(share / (1 - share))))
    good, bad = (_dictionary(texts[q][::2]) for q in (1, 0))
    measure = SizeDifference(good, bad)
    rest = [(measure(text.decode()), q) for q in (0, 1) for text in texts[q][1::2]]
    values, known = np.array([v for v, _ in rest]), np.array([q for _, q in rest])
    return QualityModel(good, bad, *_calibrate(values, known))


def with_quality(docs: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """Add the calibrated score from 0 to 1 of each whole text; null and empty texts get that of no difference."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        measure = SizeDifference(model.good, model.bad) if model.good else lambda text: 0.0
        for batch in texts:
            difference = np.array([measure(text) for text in batch], float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(model.slope * difference + model.offset, -30, 30))))

    return docs.withColumn(column, score("text"))


def held_out(doc_id: str = "doc_id"):
    """The fifth of all documents whose labels are never learnt from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learnt from the labels of four fifths of them."""
    docs = read_table(spark, root, "documents")
    model = fit_quality(docs, read_table(spark, root, "labels").where(~held_out()))
    return with_quality(docs.select("doc_id", "text"), model).select(
        "doc_id",
        F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= REJECT_BELOW).cast("int").alias("predicted"),
    )
