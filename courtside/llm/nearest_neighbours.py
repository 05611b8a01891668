"""Approximate nearest neighbours by cosine: inverted lists, scanned a few dimensions at a time.

Vectors are scaled to length one, rotated at random and dealt to the list of
their nearest centre. After a rotation every block of dimensions is a fair
sample of a distance, so a hypothesis test on the part seen so far tells early
which vectors of a list are too far away.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from courtside.llm.vectors import finite_vectors, in_cells, matrix, ranked, top
from courtside.sources.tables import read_table

#: Vectors that centres are fitted on, and the most centres.
SAMPLE = 20_000
LISTS = 256


class Index(NamedTuple):
    """A rotation, and the centres of the lists in rotated space."""

    rotation: np.ndarray
    centres: np.ndarray


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length one; the largest component goes first so that squares neither overflow nor vanish."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def fit_index(vectors: DataFrame, lists: int = LISTS, sample: int = SAMPLE, rounds: int = 10) -> Index:
    """Centres by k-means on up to ``sample`` vectors, chosen by a hash of their id."""
    rows = vectors.orderBy(F.xxhash64("id"), "id").limit(sample).select("vector").toArrow()
    known = matrix(rows.column("vector"))
    draw = np.random.default_rng(7)
    rotation = np.linalg.qr(draw.normal(size=(known.shape[1],) * 2))[0] if known.size else np.zeros((0, 0))
    if not len(known):
        return Index(rotation, known)
    known = unit(known) @ rotation
    centres = known[draw.permutation(len(known))[:lists]]
    for _ in range(rounds):
        near = (known @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, known)
        held = np.bincount(near, minlength=len(centres)) > 0
        centres = unit(sums[held & (np.abs(sums).max(axis=1) > 0)])
    return Index(rotation, centres)


def turned(index: Index, vectors: np.ndarray) -> np.ndarray:
    """Unit vectors in the index's rotated space; dimensions that the index does not know stay as they are."""
    size = len(index.rotation)
    vectors = unit(np.pad(vectors, ((0, 0), (0, max(0, size - vectors.shape[1])))))
    return np.hstack([vectors[:, :size] @ index.rotation, vectors[:, size:]])


def in_lists(vectors: DataFrame, index: Index, enough: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Vectors with the ``list`` of their nearest centres; ``enough`` tells how many of them, given all in order."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = np.argsort(-(turned(index, matrix(batch.column("vector")))[:, : len(index.rotation)] @ index.centres.T), axis=1, kind="stable")
                counts = enough(near)
                row = np.repeat(np.arange(len(near)), counts)
                lists = near[np.arange(near.shape[1]) < counts[:, None]]
                yield pa.RecordBatch.from_pydict({"list": lists.astype(np.int32), "id": batch.column("id").take(pa.array(row)), "vector": batch.column("vector").take(pa.array(row))})

    return vectors.mapInArrow(deal, "list int, id long, vector array<double>")


def cosine_search(index: Index, k: int, block: int = 8, doubt: float = 2.1) -> Callable:
    """A search of ``in_cells`` for the ``k`` nearest vectors; a larger ``doubt`` drops fewer of them early."""

    def search(ids: np.ndarray, vectors: np.ndarray) -> Callable:
        columns = np.ascontiguousarray(turned(index, vectors).T)
        plain = unit(vectors)
        size = len(columns)

        def best(query: int, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            alive = np.flatnonzero(ids != query)
            goal = turned(index, vector[None, :])[0]
            far = np.zeros(len(alive))
            limit = np.inf
            for at in range(0, size, block):
                if len(alive) <= k:
                    break
                far += ((columns[at : at + block, alive] - goal[at : at + block, None]) ** 2).sum(axis=0)
                if not at:  # whole distances of the first few bound the k-th best
                    first = alive[np.argpartition(far, k - 1)[:k]]
                    limit = ((columns[:, first] - goal[:, None]) ** 2).sum(axis=0).max()
                seen = min(at + block, size)
                near = far <= limit * seen / size * (1 + doubt / np.sqrt(seen)) ** 2
                alive, far = alive[near], far[near]
            exact = plain[alive] @ unit(vector[None, :])[0]
            chosen = top(exact, ids[alive], k)
            return ids[alive[chosen]], exact[chosen]

        return best

    return search


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, lists: int = LISTS, share: float = 0.5) -> DataFrame:
    """Each query's ``k`` nearest vectors of other ids by cosine, as far as its lists hold them.

    Both tables have ``vec_id`` and ``embedding``. Every vector is indexed; a
    query scans the nearest lists that together hold ``share`` of all vectors,
    and more than ``k`` of them. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the cosine of the original vectors; ties go to
    the smaller ``vec_id``. Rows with a null id, or a vector that is null,
    zero or not finite throughout, take no part. Shorter vectors count as
    filled up with zeros.
    """

    def usable(table: DataFrame) -> DataFrame:
        return finite_vectors(table).where(F.exists("vector", lambda x: x != 0))

    known = usable(vectors)
    index = fit_index(known, lists)
    items = in_lists(known, index, lambda near: np.ones(len(near), int))
    sizes = np.zeros(max(1, len(index.centres)), np.int64)
    for row in items.groupBy("list").count().collect():  # one row per list
        sizes[row["list"]] = row["count"]
    wanted = max(share * sizes.sum(), k + 1)
    probes = in_lists(usable(queries), index, lambda near: np.minimum((np.cumsum(sizes[near], axis=1) < wanted).sum(axis=1) + 1, near.shape[1]))
    found = in_cells(items, probes, cosine_search(index, k), "double")
    return ranked(found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")), k)


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 5 nearest found of every 50th of the ``embeddings`` among all others."""
    vectors = read_table(spark, root, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), k=5)
