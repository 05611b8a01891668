"""Words of documents that lie in a passage which an earlier document has too.

Both substring operators first find anchors, places where a document shares
some words with another. Here the windows around the anchors are compared in
full: a window of ``window`` words is a copy if its words also start in a
document with a smaller id, and runs of copied windows make up maximal
repeats. Windows are equal if 96 bits of two independent hashes of their words
are: among 10**13 windows, 64 bits alone would confuse millions of pairs.

Hashes travel in packed groups, one binary value per task and bucket. A task
settles repeats among its own documents at once and sends on only the first
of them, so that a passage in very many documents weighs no more in its bucket
than one in as many documents as there are tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from courtside.llm.words import Words, mixed, pieces, split, window_hashes, within, word_hashes

#: Rows held before a task packs them, and bytes of text per bucket.
FLUSH = 1 << 20
BUCKET_BYTES = 1 << 23
FOUND = "doc_id long, place int"
PACKED = "bucket int, places binary"


def bucket_count(docs: DataFrame) -> int:
    """Buckets for the texts' hashes: each gets those of some megabytes of text, whatever the size of the table."""
    return int(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES + 16


def pack(hashes: np.ndarray, docs: np.ndarray, places: np.ndarray) -> bytes:
    """Rows in order of document and place; ids and places as differences in as few bytes as they need."""
    step = np.diff(docs, prepend=docs[:1])
    ahead = np.where(step == 0, np.diff(places, prepend=0), places)
    parts = [np.array([len(docs), docs[0], hashes.nbytes // len(docs)], np.int64).tobytes(), hashes.tobytes()]
    for values in (step, ahead):
        size = next(s for s in (1, 2, 4, 8) if int(values.view(np.uint64).max()) < 1 << (8 * s))
        parts += [np.array([size], np.int64).tobytes(), values.astype(f"u{size}").tobytes()]
    return b"".join(parts)


def unpack(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    count, doc, size = np.frombuffer(data, np.int64, 3).tolist()
    at = 24
    hashes = np.frombuffer(data, f"u{size}", count, at) if size <= 8 else np.frombuffer(data, np.uint32, 3 * count, at).reshape(-1, 3)
    at += size * count
    columns = []
    for _ in range(2):
        size = int(np.frombuffer(data, np.int64, 1, at)[0])
        columns.append(np.frombuffer(data, f"u{size}", count, at + 8).astype(np.int64))
        at += 8 + size * count
    docs = doc + np.cumsum(columns[0])
    starts = np.flatnonzero(np.append(True, columns[0][1:] != 0))
    sums = np.cumsum(columns[1])
    places = sums - np.repeat(sums[starts] - columns[1][starts], np.diff(np.append(starts, count)))
    return hashes, docs, places


def runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that sorts the keys (stable), the start of each run of equal keys, and each sorted row's run.

    Keys are single numbers or rows of several.
    """
    order = np.argsort(keys, kind="stable") if keys.ndim == 1 else np.lexsort(keys.T)
    held = keys[order]
    differ = held[1:] != held[:-1]
    fresh = np.append(True, differ if keys.ndim == 1 else differ.any(axis=1))[: len(held)]
    return order, np.flatnonzero(fresh), np.cumsum(fresh) - 1


Judge = Callable[[np.ndarray, np.ndarray, bool], tuple[np.ndarray, np.ndarray]]


def exchange(source: DataFrame, rows: Callable, judge: Judge, buckets: int, width: int, read: Callable = iter) -> DataFrame:
    """Places of documents that ``judge`` picks among all rows with equal hashes: ``doc_id`` and ``places``.

    ``rows`` turns some megabytes of ``source`` into hashes, document ids and
    places. ``judge`` gets hashes and ids in ascending order of the ids, and
    returns masks of the rows found and of those that others still need. It
    sees the rows of each task first, and last (``True``) what is left of each
    bucket. A hash travels as its bucket, drawn from its upper half, and
    ``width`` more bytes; with 12, ``rows`` gives three 32-bit numbers for
    each row. A place can be listed twice. ``read`` adds the column ``text``
    to batches that lack it.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        size = 0

        def flush() -> pa.RecordBatch:
            hashes, docs, places = (np.concatenate(x) for x in zip(*held))
            held.clear()
            if (np.diff(docs) < 0).any():
                order = np.lexsort((places, docs))
                hashes, docs, places = hashes[order], docs[order], places[order]
            found, needed = judge(hashes, docs, False)
            names, packed = [], []
            # What was found here rides along in buckets of its own, below zero.
            local = np.flatnonzero(found)
            for at in range(0, len(local), 1 << 16):
                take = local[at : at + (1 << 16)]
                names.append(-1 - int(docs[take[0]]) % buckets)
                packed.append(pack(np.zeros(len(take), np.uint8), docs[take], places[take]))
            hashes, docs, places = hashes[needed], docs[needed], places[needed]
            upper = hashes >> np.uint64(40) if hashes.ndim == 1 else hashes[:, 0].astype(np.uint64) >> np.uint64(8)
            bucket = (upper * np.uint64(buckets) >> np.uint64(24)).astype(np.int32)
            short = hashes.astype(f"u{width}") if width < 8 else hashes
            order = np.argsort(bucket, kind="stable")
            cuts = np.flatnonzero(np.append(True, np.diff(bucket[order]) != 0)[: len(order)])
            for a, b in zip(cuts, np.append(cuts[1:], len(order))):
                take = order[a:b]
                names.append(int(bucket[take[0]]))
                packed.append(pack(short[take], docs[take], places[take]))
            return pa.RecordBatch.from_arrays([pa.array(names, pa.int32()), pa.array(packed, pa.binary())], ["bucket", "places"])

        for piece in pieces(read(batches)):
            part = rows(piece)
            if len(part[0]):
                held.append(part)
                size += len(part[0])
            if size >= FLUSH:
                yield flush()
                size = 0
        if held:
            yield flush()

    def settle(table: pa.Table) -> pa.Table:
        parts = [unpack(x.as_py()) for x in table.column("places")]
        hashes, docs, places = (np.concatenate(x) for x in zip(*parts))
        if table.column("bucket")[0].as_py() >= 0:
            order = np.lexsort((places, docs))
            hashes, docs, places = hashes[order], docs[order], places[order]
            found, _ = judge(hashes, docs, True)
            docs, places = docs[found], places[found]
        return pa.table({"doc_id": docs, "place": places.astype(np.int32)})

    return by_document(source.mapInArrow(send, PACKED).groupBy("bucket").applyInArrow(settle, FOUND))


def by_document(found: DataFrame) -> DataFrame:
    """Gather the places of each document; they are at most some per word."""
    return found.groupBy("doc_id").agg(F.collect_list("place").alias("places"))


def copied(keys: np.ndarray, docs: np.ndarray, last: bool) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose key a smaller document has, and those of each key's smallest document."""
    order, starts, run = runs(keys)
    later = np.empty(len(keys), bool)
    later[order] = docs[order] != docs[order][starts][run]
    return later, ~later


def join_key() -> Column:
    """``doc_id``, or the least long for null: a key that is never null gets no filter of its own in an inner join."""
    return F.coalesce("doc_id", F.lit(-(1 << 63))).alias("key")


def whole_rows(docs: DataFrame) -> DataFrame:
    """The entire rows by ``key``, so that every join with the documents can use the same shuffle."""
    return docs.select(join_key(), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))


def with_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches with the rows' texts as a column ``text``."""
    for batch in batches:
        yield batch.append_column("text", batch.column("row").field("text"))


def copied_windows(docs: DataFrame, anchors: DataFrame, anchor: int, window: int, buckets: int) -> DataFrame:
    """Starts of the windows that an earlier document has too, as ``doc_id`` and ``copies``.

    ``anchors`` holds ``places`` of documents where ``anchor`` words are
    shared with another document; only windows that contain one are compared.
    """
    reach = window - anchor

    def rows(piece: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = split(piece.column("text"))
        starts, text = within(words.bounds, window)
        lists = piece.column("places")
        # Windows that start at most ``reach`` words before an anchor, as a running sum of opens and closes.
        owner = np.repeat(words.bounds[:-1], np.diff(lists.offsets.to_numpy()))
        at = lists.flatten().to_numpy() + owner
        open_at = np.bincount(np.maximum(at - reach, owner), minlength=len(words.first) + 2)
        shut_at = np.bincount(at + 1, minlength=len(words.first) + 2)
        near = np.cumsum(open_at - shut_at)[starts] > 0
        starts, text = starts[near], text[near]
        hashes = word_hashes(words)
        one, two = (window_hashes(h, window)[starts] for h in (hashes, mixed(hashes + np.uint64(1))))
        parts = [(h >> np.uint64(32)).astype(np.uint32) for h in (one, two)]
        return np.stack([*parts, one.astype(np.uint32)], axis=1), piece.column("key").to_numpy()[text], starts - words.bounds[:-1][text]

    near = whole_rows(docs).join(anchors.select(join_key(), "places"), "key")
    return exchange(near, rows, copied, buckets, 12, with_texts).withColumnRenamed("places", "copies")


def covered(words: Words, copies: pa.Array, window: int) -> np.ndarray:
    """Which words lie in a copied window; ``copies`` lists the starts of these in each text."""
    copies = copies.fill_null([]) if copies.null_count else copies
    counts = np.diff(copies.offsets.to_numpy())
    at = copies.flatten().to_numpy() + np.repeat(words.bounds[:-1], counts)
    size = len(words.first) + 1
    return np.cumsum(np.bincount(at, minlength=size) - np.bincount(at + window, minlength=size))[:-1] > 0
