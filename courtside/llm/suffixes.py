"""Sparse suffix arrays: sorted suffixes of chosen places, compared with their neighbours.

A suffix is kept as the codes of its first words; longer agreement is left to
whoever extends a match. Suffixes are dealt out by these words and sorted
within each deal, so suffixes that agree are neighbours in one task. A task
that makes suffixes settles those its own documents share, and sends on one of
them, so that a passage in very many documents does not fill one deal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from courtside.llm.shared_words import FOUND, by_document, runs
from courtside.llm.words import mixed, pieces

FLUSH = 1 << 18
SUFFIX = "suffix binary, known boolean, doc_id long, place int"


def heads(codes: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """The first ``size`` codes of the suffixes at ``places``, as rows that sort like the suffixes."""
    return codes[places[:, None] + np.arange(size)].astype(">u4")


def _matches(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows share their key with another document, and one row for each such key."""
    order, starts, run = runs(keys)
    held = docs[order]
    shared = np.minimum.reduceat(held, starts) != np.maximum.reduceat(held, starts)
    found = np.empty(len(keys), bool)
    found[order] = shared[run]
    return found, order[starts[shared]]


def shared_suffixes(source: DataFrame, rows: Callable) -> DataFrame:
    """Places of suffixes that begin like one of another document: ``doc_id`` and ``places``.

    ``rows`` turns some megabytes of ``source`` into suffix heads (one row of codes
    each), document ids and places.
    """

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def flush() -> pa.RecordBatch:
            suffix, docs, places = (np.concatenate(x) for x in zip(*held))
            held.clear()
            key = np.zeros(len(suffix), np.uint64)
            for column in suffix.T:
                key = mixed(key ^ column.astype(np.uint64)) + np.uint64(1)
            known, speakers = _matches(key, docs)
            suffix = np.ascontiguousarray(suffix)
            # Settled suffixes need no neighbours: their own number spreads them evenly.
            spread = np.flatnonzero(known)
            suffix = np.concatenate([suffix, suffix[speakers]])
            suffix[spread, 0] = mixed(docs[spread].astype(np.uint64) + places[spread].astype(np.uint64)) >> np.uint64(32)
            known = np.append(known, np.zeros(len(speakers), bool))
            docs, places = np.append(docs, docs[speakers]), np.append(places, places[speakers])
            width = suffix.shape[1] * 4
            data = pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(suffix), [None, pa.py_buffer(suffix.tobytes())])
            columns = [data.cast(pa.binary()), pa.array(known), pa.array(docs, pa.int64()), pa.array(places, pa.int32())]
            return pa.RecordBatch.from_arrays(columns, ["suffix", "known", "doc_id", "place"])

        for piece in pieces(batches):
            part = rows(piece)
            if len(part[0]):
                held.append(part)
            if sum(len(x[0]) for x in held) >= FLUSH:
                yield flush()
        if held:
            yield flush()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None

        def settle(table: pa.Table) -> list[pa.RecordBatch]:
            suffix = table.column("suffix").combine_chunks()
            new = pa.compute.not_equal(suffix[1:], suffix[:-1]).to_numpy(zero_copy_only=False)
            found, _ = _matches(np.cumsum(np.append(0, new)), table.column("doc_id").to_numpy())
            found |= table.column("known").to_numpy()
            return table.select(["doc_id", "place"]).filter(pa.array(found)).combine_chunks().to_batches()

        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            rest = pa.concat_tables([rest, table]) if rest is not None else table
            same = pa.compute.equal(rest.column("suffix"), rest.column("suffix")[-1]).to_numpy()
            cut = len(same) - int(np.argmin(same[::-1])) if not same.all() else 0
            if cut:  # the last run may go on in the next batch
                yield from settle(rest.slice(0, cut))
                rest = rest.slice(cut)
        if rest is not None:
            yield from settle(rest)

    suffixes = source.mapInArrow(make, SUFFIX).repartition("suffix").sortWithinPartitions("suffix")
    return by_document(suffixes.mapInArrow(compare, FOUND))
