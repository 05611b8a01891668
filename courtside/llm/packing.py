"""Pack tokenized documents into training sequences without changing their order.

Sequences are consecutive windows of the token stream. They are cut at the end
of a document or a sentence where possible, at the cuts that together cost
least in padding and in broken documents.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from courtside.llm.tokens import Tokenizer, default_ranks
from courtside.llm.words import pieces
from courtside.sources.tables import read_table

#: Cost in padding tokens of a cut after a sentence, and of one within a sentence.
SENTENCE_CUT = 2
INNER_CUT = 8
STREAM_BYTES = 1 << 22


def best_cuts(places: np.ndarray, costs: np.ndarray, length: int) -> np.ndarray:
    """Places to cut so that padding plus cut costs are least, each window at most ``length`` long.

    ``places`` ascend from 0 to the end of the stream, at most ``length``
    apart. A window is padded to ``length`` unless its size is a power of two.
    With the cheapest way to every place known, a window ending at ``p`` costs
    ``length - p`` plus the least (way + place) over the places within reach,
    which a monotone queue yields in constant time.
    """
    count = len(places)
    exact: dict[int, list[int]] = {}
    size = 1
    while size < length:
        at = np.searchsorted(places, places - size)
        for end in np.flatnonzero((places >= size) & (places[np.minimum(at, count - 1)] == places - size)).tolist():
            exact.setdefault(end, []).append(int(at[end]))
        size *= 2
    spots, dues = places.tolist(), costs.tolist()
    way, back = [0] * count, [0] * count
    queue: deque[tuple[int, int]] = deque([(0, 0)])
    for end in range(1, count):
        spot = spots[end]
        while spots[queue[0][1]] < spot - length:
            queue.popleft()
        least, start = queue[0]
        least += length - spot
        if spot - spots[start] & (spot - spots[start] - 1) == 0:
            least = way[start]
        for other in exact.get(end, ()):
            if way[other] < least:
                least, start = way[other], other
        least += dues[end]
        way[end], back[end] = least, start
        least += spot
        while queue and queue[-1][0] >= least:
            queue.pop()
        queue.append((least, end))
    cuts = [count - 1]
    while cuts[-1]:
        cuts.append(back[cuts[-1]])
    return places[cuts[::-1]]


def cut_places(ids: np.ndarray, ends: np.ndarray, closes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a stream may be cut and at what cost: after documents, after sentences, and within long sentences."""
    cost = np.full(len(ids) + 1, -1, np.int64)
    inner = np.flatnonzero(closes[ids]) + 1
    cost[inner] = SENTENCE_CUT
    cost[ends] = 0
    cost[0] = 0
    places = np.flatnonzero(cost >= 0)
    step = max(1, length // 32)
    gaps = np.flatnonzero(np.diff(places) > step * 4)
    for a, b in zip(places[gaps], places[gaps + 1]):
        cost[a + step : b : step] = INNER_CUT
    places = np.flatnonzero(cost >= 0)
    return places, cost[places]


def pack(docs: DataFrame, length: int = 1024, end_id: int = 0, ranks_path: str | None = None) -> DataFrame:
    """Pack whole documents into sequences of at most ``length`` tokens.

    Every document's ids are followed by ``end_id``; a null text is empty. One
    row per piece of a document: ``doc_id``, ``start`` (ids of the document
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` within the sequence. Each
    task packs the documents of its input partition in their order, some
    megabytes of text at a time, so no shuffle is needed.
    """
    path = ranks_path or default_ranks()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(path)
        number = TaskContext.get().partitionId() << 36
        for batch in pieces(batches, limit=STREAM_BYTES):
            ids, counts = tokenizer.encode(batch.column("text"), end_id)
            ends = np.cumsum(counts)
            cuts = best_cuts(*cut_places(ids, ends, tokenizer.closes, length), length)
            starts = np.union1d(cuts[:-1], ends[:-1])
            stops = np.append(starts[1:], len(ids))
            doc = np.searchsorted(ends, starts, "right")
            sequence = np.searchsorted(cuts, starts, "right") - 1
            bounds = np.append(starts, len(ids)).astype(np.int64) * 4
            held = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(ids)])
            table = {
                "doc_id": batch.column("doc_id").cast(pa.int64()).take(pa.array(doc)),
                "start": starts - (ends - counts)[doc],
                "length": stops - starts,
                "ids": held.cast(pa.binary()),
                "doc_tokens": counts[doc],
                "sequence_id": number + sequence,
                "offset": starts - cuts[sequence],
            }
            number += len(cuts) - 1
            yield pa.RecordBatch.from_pydict(table)

    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens; each piece with a checksum of its ids."""
    pieces = pack(read_table(spark, root, "documents"), length=1024, end_id=0)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
