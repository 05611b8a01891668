"""Find passages that an earlier document has too, with a sparse suffix array.

Only suffixes at minimisers are kept: places whose first words have the least
hash among all places of some window. Equal windows choose equal places, so
every repeated passage has a suffix in the array in each of its documents.
Neighbours that begin alike are then extended to the left and right.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from courtside.llm.numbering import text_numbers
from courtside.llm.shared_words import bucket_count, copied_windows
from courtside.llm.suffixes import heads, shared_suffixes
from courtside.llm.words import sliding, split, window_hashes, within, word_hashes
from courtside.sources.tables import read_table

HEAD = 8


def minimisers(hashes: np.ndarray, bounds: np.ndarray, window: int, head: int = HEAD) -> np.ndarray:
    """Places whose ``head`` words have the least hash in some window of ``window`` words of one text."""
    grams = window_hashes(hashes, head)
    starts, _ = within(bounds, window)
    reach = window - head + 1
    least = np.zeros(len(grams), np.uint64)  # windows that cross texts choose nothing
    least[starts] = sliding(grams, reach)[starts]
    padded = np.concatenate([np.zeros(reach - 1, np.uint64), least])
    return np.flatnonzero((sliding(padded, reach, np.maximum) == grams) & (grams > 0))


def repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Maximal passages made of runs of ``window`` words that a document with a smaller ``doc_id`` has too.

    One row per passage: ``doc_id``, ``start`` (words before it) and
    ``n_words``. Texts that are null or shorter than the window have none.
    Rows with a null ``doc_id`` are not searched. Rows with the same ``doc_id``
    and text are one document; different texts with one ``doc_id`` are documents
    of their own, in order of a hash, and list their passages under that id.
    """
    numbers = text_numbers(docs)
    if numbers is not None:
        marked = docs.select("doc_id", "text", F.xxhash64("text").alias("mark"))
        apart = marked.join(numbers, (marked["doc_id"] == numbers["id"]) & (marked["mark"] == numbers["mark"]))
        found = repeated_passages(apart.select(F.col("number").alias("doc_id"), "text"), window)
        named = found.withColumnRenamed("doc_id", "number").join(numbers, "number")
        return named.select(F.col("id").alias("doc_id"), "start", "n_words")

    def rows(piece: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = split(piece.column("text"))
        hashes = word_hashes(words)
        places = minimisers(hashes, words.bounds, window)
        text = np.searchsorted(words.bounds, places, "right") - 1
        codes = (hashes >> np.uint64(32)).astype(np.uint32)
        return heads(codes, places, HEAD), piece.column("doc_id").to_numpy()[text], places - words.bounds[text]

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("copies")
            doc = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
            at = lists.flatten().to_numpy().astype(np.int64)
            order = np.lexsort((at, doc))
            doc, at = doc[order], at[order]
            fresh = np.append(True, (doc[1:] != doc[:-1]) | (at[1:] > at[:-1] + window))[: len(at)]
            first = np.flatnonzero(fresh)
            last = np.append(first[1:], len(at))[: len(first)] - 1
            columns = [batch.column("doc_id").take(pa.array(doc[first])), pa.array(at[first]), pa.array(at[last] + window - at[first])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_words"])

    known = docs.select("doc_id", "text").where("doc_id is not null")
    copies = copied_windows(known, shared_suffixes(known, rows), HEAD, window, bucket_count(docs))
    return copies.mapInArrow(spans, "doc_id long, start long, n_words long")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more in ``documents`` that an earlier document has too."""
    return repeated_passages(read_table(spark, root, "documents"), window=50)
