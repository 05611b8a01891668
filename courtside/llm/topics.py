"""Topics of documents: clusters of word use, fitted on all whole texts and given to each."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, functions as F

from courtside.llm.words import flat, pieces, split, word_hashes

FEATURES = 512
#: A class of words that a text uses, and its share of the usage's length in units of 1 / ``ONE``.
CELL = np.dtype([("slot", "<u2"), ("weight", "<u4")])
ONE = 1 << 24


def _scaled(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; a row of zeros stays."""
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _usage(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's word counts in hashed classes, damped and scaled to length one, and its number of words."""
    words = split(texts)
    counts = np.diff(words.bounds)
    text = np.repeat(np.arange(len(texts)), counts)
    slots = text * FEATURES + (word_hashes(words) % np.uint64(FEATURES)).astype(np.int64)
    usage = np.log1p(np.bincount(slots, minlength=len(texts) * FEATURES).reshape(-1, FEATURES))
    return _scaled(usage), counts


def _usages(docs: DataFrame) -> DataFrame:
    """The ``usage`` of each whole text that has words, as packed ``CELL`` records of the classes it uses."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            usage, counts = _usage(piece.column("text"))
            usage = usage[counts > 0]
            text, slot = np.nonzero(usage)
            cells = np.empty(len(slot), CELL)
            cells["slot"], cells["weight"] = slot, np.rint(usage[text, slot] * ONE)
            ends = np.searchsorted(text, np.arange(len(usage) + 1)) * CELL.itemsize
            packed = pa.Array.from_buffers(pa.binary(), len(usage), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(cells.tobytes())])
            yield pa.RecordBatch.from_arrays([packed], ["usage"])

    return docs.select("text").mapInArrow(run, "usage binary")


def _unpacked(packed: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` whole numbers for each packed usage."""
    data, offsets = flat(packed)
    cells = np.frombuffer(data.tobytes(), CELL)
    usage = np.zeros((len(packed), FEATURES))
    usage[np.repeat(np.arange(len(packed)), np.diff(offsets) // CELL.itemsize), cells["slot"]] = cells["weight"]
    return usage


def _nearest_sums(usages: DataFrame, centres: np.ndarray) -> np.ndarray:
    """For each centre, the sum of the usages nearest to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(centres.shape, np.int64)
        for batch in batches:
            usage = _unpacked(batch.column("usage"))
            nearest = np.argmax(usage @ centres.T, axis=1)
            sums += ((nearest == np.arange(len(centres))[:, None]).astype(float) @ usage).astype(np.int64)
        topic, slot = np.nonzero(sums)
        columns = [pa.array(topic, pa.int32()), pa.array(slot, pa.int32()), pa.array(sums[topic, slot])]
        yield pa.RecordBatch.from_arrays(columns, ["topic", "slot", "part"])

    parts = usages.mapInArrow(run, "topic int, slot int, part long")
    sums = np.zeros(centres.shape)
    for topic, slot, total in parts.groupBy("topic", "slot").agg(F.sum("part")).collect():  # topics x FEATURES rows at most
        sums[topic, slot] = total
    return sums


def fit_topics(docs: DataFrame, topics: int = 8, rounds: int = 20) -> np.ndarray:
    """Centres of ``topics`` clusters by spherical k-means over all documents and their whole texts.

    In each round every task adds up its documents' usages per nearest centre,
    and only these sums are brought together. They are sums of whole numbers,
    so the centres do not depend on how the table is laid out. Stops early
    once a round leaves the centres as they are.
    """
    usages = _usages(docs).persist(StorageLevel.DISK_ONLY)
    try:
        code = F.xxhash64("usage")
        first = [row.code for row in usages.select(code.alias("code")).distinct().orderBy("code").limit(topics).collect()]
        if not first:
            return np.zeros((1, FEATURES))
        starts = usages.where(code.isin(first)).groupBy(code.alias("code")).agg(F.min("usage").alias("usage")).orderBy("code").collect()
        centres = _scaled(_unpacked(pa.array([bytes(row.usage) for row in starts], pa.binary())))
        for _ in range(rounds):
            sums = _nearest_sums(usages, centres)
            moved = np.where(sums.any(axis=1, keepdims=True), _scaled(sums), centres)
            if np.array_equal(moved, centres):
                break
            centres = moved
        return centres
    finally:
        usages.unpersist()


def topic_and_words(centres: np.ndarray, text: str = "text") -> Column:
    """A struct of the nearest topic and the number of words of each text (topic 0 and no words if null)."""

    @F.arrow_udf("struct<topic:int,n_words:long>")
    def assign(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
            for piece in pieces(iter([pa.RecordBatch.from_arrays([batch], ["text"])])):
                usage, counts = _usage(piece.column("text"))
                found.append((np.argmax(usage @ centres.T, axis=1), counts))
            topic, count = (np.concatenate(x) for x in zip(*found))
            yield pa.StructArray.from_arrays([pa.array(topic, pa.int32()), pa.array(count, pa.int64())], ["topic", "n_words"])

    return assign(text)
