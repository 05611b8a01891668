"""Cut passages that an earlier document has too, found from fixed blocks.

Every document is cut into blocks of words that don't overlap; these are the
reference blocks. Every rolling window of the same size then probes them. Any
passage of ``window`` words holds a whole block, so a hit lies in each repeat,
and is extended to all the words that repeat around it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from courtside.llm.numbering import text_numbers
from courtside.llm.shared_words import bucket_count, copied_windows, covered, exchange, join_key, runs, whole_rows, with_texts
from courtside.llm.words import pieces, split, window_hashes, within, word_hashes
from courtside.sources.tables import read_table


def block_hits(docs: DataFrame, block: int, buckets: int) -> DataFrame:
    """Places where a window of ``block`` words equals a reference block of another document, or is one that was hit."""

    def rows(piece: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = split(piece.column("text"))
        starts, text = within(words.bounds, block)
        places = starts - words.bounds[:-1][text]
        hashes = window_hashes(word_hashes(words), block)[starts]
        # The lowest bit tells reference blocks from other windows.
        hashes = (hashes & ~np.uint64(1)) | (places % block == 0).astype(np.uint64)
        return hashes, piece.column("doc_id").to_numpy()[text], places

    def hit(hashes: np.ndarray, ids: np.ndarray, last: bool) -> tuple[np.ndarray, np.ndarray]:
        """Windows that several documents share: within a task all of them, at last those that are also a block."""
        order, starts, run = runs(hashes >> hashes.dtype.type(1))
        ends = np.append(starts[1:], len(order)) - 1
        held = ids[order]
        shared = held[starts] != held[ends]
        blocks = (hashes[order] & hashes.dtype.type(1)).astype(bool)
        some = np.logical_or.reduceat(blocks, starts) if len(starts) else shared
        found = np.empty(len(order), bool)
        found[order] = (shared & some if last else shared)[run]
        # Of windows found here, one speaks for all: a reference block if there is one.
        needed = ~found
        if not last:
            at = np.where(blocks, np.arange(len(order)), len(order))
            speaker = np.minimum.reduceat(at, starts) if len(starts) else starts
            speaker = np.where(speaker < len(order), speaker, starts)
            needed[order[speaker[shared]]] = True
        return found, needed

    known = docs.select("doc_id", "text").where("doc_id is not null")
    return exchange(known, rows, hit, buckets, 4)


def cut_repeats(docs: DataFrame, window: int = 50, counts: tuple[str, str] = ("n_words", "n_removed")) -> DataFrame:
    """The documents without the words that lie in a repeated passage.

    A word goes if a run of ``window`` words around it also occurs in a
    document with a smaller ``doc_id``; all passages are judged on the input.
    The white space before a cut stays, so the other words stay apart. Columns
    are those of ``docs``, and the two named by ``counts`` count the words
    before the cut and those cut; they replace columns of that name. Null texts
    and rows with a null ``doc_id`` stay as they are. Rows with the same
    ``doc_id`` and text are one document and don't repeat each other; different
    texts with one ``doc_id`` are documents of their own, in order of a hash.
    """
    numbers = text_numbers(docs)
    if numbers is not None:
        held = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("held"), F.xxhash64("text").alias("mark"))
        apart = held.join(numbers, (held["held.doc_id"] == numbers["id"]) & (held["mark"] == numbers["mark"]), "left")
        found = cut_repeats(apart.select(F.col("number").alias("doc_id"), F.col("held.text").alias("text"), "held"), window, counts)
        own = [(F.col("text") if c == "text" else F.col("held")[c]).alias(c) for c in docs.columns if c not in counts]
        return found.select(*own, *counts)
    block = window // 2
    buckets = bucket_count(docs)
    copies = copied_windows(docs, block_hits(docs, block, buckets), block, window, buckets)
    joined = whole_rows(docs).join(copies.select(join_key(), "copies"), "key", "left").select("row", "copies")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(with_texts(batches)):
            texts = piece.column("text")
            words = split(texts)
            gone = covered(words, piece.column("copies"), window)
            # A cut word takes the white space behind it along.
            text = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
            behind = np.minimum(np.append(words.first[1:], len(words.data)), words.offsets[1:][text])
            size = len(words.data) + 1
            off = np.bincount(words.first[gone], minlength=size) - np.bincount(behind[gone], minlength=size)
            keep = np.cumsum(off)[:-1] == 0
            offsets = np.concatenate([[0], np.cumsum(keep)])[words.offsets]
            kept = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(words.data[keep]))
            if texts.null_count:
                kept = pa.compute.if_else(texts.is_null(), None, kept)
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.bounds])
            row = piece.column("row")
            columns = {field.name: row.field(i) for i, field in enumerate(row.type) if field.name not in counts}
            columns |= {"text": kept.cast(pa.string())} | dict(zip(counts, (np.diff(words.bounds), removed)))
            yield pa.RecordBatch.from_pydict(columns)

    schema = type(docs.schema)([f for f in docs.schema if f.name not in counts])
    for name in counts:
        schema = schema.add(name, "long")
    return joined.mapInArrow(cut, schema)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Word counts of every document before and after cutting repeated passages of 50 words, and a digest of the rest."""
    docs = cut_repeats(read_table(spark, root, "documents").select("doc_id", "text"), window=50)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return docs.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
