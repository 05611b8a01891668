"""Exact search for the largest inner products, by branch and bound over blocks of dimensions.

Vectors are held column by column. After each block of dimensions, what the
rest can still add is at most the product of both remaining lengths; vectors
that can no longer reach the k-th best are dropped before the next block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from courtside.llm.vectors import finite_vectors, in_cells, ranked, top
from courtside.sources.tables import read_table


def rest_lengths(vectors: np.ndarray, block: int) -> np.ndarray:
    """Length of each vector's part from every block on; one row per block, and zeros behind the last."""
    squares = np.add.reduceat(vectors**2, np.arange(0, vectors.shape[1], block), axis=1)
    return np.sqrt(np.vstack([np.cumsum(squares[:, ::-1], axis=1)[:, ::-1].T, np.zeros(len(vectors))]))


def product_search(k: int, block: int = 8) -> Callable:
    """A search of ``in_cells`` for the ``k`` largest inner products of whole-numbered vectors."""

    def search(ids: np.ndarray, vectors: np.ndarray) -> Callable:
        columns = np.ascontiguousarray(vectors.T)
        whole = vectors.astype(np.int64)
        rest = rest_lengths(vectors, block) if len(columns) else np.zeros((1, len(ids)))

        def best(query: int, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            alive = np.flatnonzero(ids != query)
            scores = np.zeros(len(alive))
            ahead = rest_lengths(vector[None, :], block)[:, 0] if len(vector) else np.zeros(1)
            margin = 1e-9 * ahead[0] * rest[0].max()  # rounding can't drop a vector
            for at in range(0, len(vector), block):
                if len(alive) <= k:
                    break
                scores += vector[at : at + block] @ columns[at : at + block, alive]
                reach = ahead[at // block + 1] * rest[at // block + 1, alive]
                floor = np.partition(scores - reach, -k)[-k]
                open_ = scores + reach >= floor - margin
                if np.count_nonzero(open_) < 0.8 * len(alive) or at + block >= len(vector):
                    alive, scores = alive[open_], scores[open_]
            exact = whole[alive] @ vector.astype(np.int64)
            chosen = top(exact, ids[alive], k)
            return ids[alive[chosen]], exact[chosen]

        return best

    return search


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """Each query's ``k`` largest inner products with the vectors of other ids.

    Both tables have ``vec_id`` and ``embedding``; a component x counts as the
    whole number floor(``scale`` * x). Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; ties go to the smaller ``vec_id``, and a query
    with fewer than ``k`` others gets them all. Rows with a null id or vector,
    or with a component that is null or not finite, take no part. Shorter
    vectors count as filled up with zeros, and of rows that share an id one is
    used.
    """

    def scaled(table: DataFrame) -> DataFrame:
        steps = F.transform("vector", lambda x: F.floor(x * F.lit(float(scale))).cast("double"))
        return finite_vectors(table).select(F.lit(0).alias("list"), "id", steps.alias("vector"))

    return ranked(in_cells(scaled(vectors), scaled(queries), product_search(k), "long"), k)


def embedding_products(spark: SparkSession, root: str) -> DataFrame:
    """The 5 largest inner products of every 50th of the ``embeddings`` with all others."""
    vectors = read_table(spark, root, "embeddings")
    return largest_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)
