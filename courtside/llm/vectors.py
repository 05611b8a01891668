"""Vectors as matrices, and the pairing of many queries with many vectors in cells of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

#: Most vectors and queries that meet in one cell, on average.
CELL_ITEMS = 1 << 14
CELL_QUERIES = 1 << 12
RANKED = "query_id long, vec_id long, score {}"


def finite_vectors(table: DataFrame) -> DataFrame:
    """``id`` and ``vector`` (of doubles) of the rows that have both, without null, NaN or infinite components."""
    vector = F.col("embedding").cast("array<double>")
    whole = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return table.where(F.col("vec_id").isNotNull() & whole).select(F.col("vec_id").cast("long").alias("id"), vector.alias("vector"))


def matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """One row per vector; shorter ones are filled up with zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = np.diff(vectors.offsets.to_numpy()) if len(vectors) else np.zeros(0, int)
    width = int(sizes.max(initial=0))
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def _distinct(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors; of rows that share an id, the one whose vector sorts first."""
    ids, found = table.column("id").to_numpy(), matrix(table.column("vector"))
    found = np.pad(found, ((0, 0), (0, width - found.shape[1])))
    order = np.lexsort((*found.T[::-1], ids)) if len(np.unique(ids)) < len(ids) else np.argsort(ids)
    first = np.append(True, np.diff(ids[order]) != 0)[: len(ids)]
    return ids[order][first], found[order][first]


def in_cells(items: DataFrame, queries: DataFrame, search: Callable, score: str) -> DataFrame:
    """Run ``search`` on all queries and vectors of each ``list``.

    Both tables have ``list``, ``id`` and ``vector``. A list with many vectors
    or queries is dealt out to several cells, so that every query of the list
    meets every vector once and no cell grows with the tables.
    ``search(ids, vectors)`` prepares a cell and returns a function that maps a
    query's id and vector to the ids and scores of its best vectors.
    """
    counts = items.groupBy("list").agg(F.count("*").alias("n")).join(queries.groupBy("list").agg(F.count("*").alias("q")), "list")
    parts = F.broadcast(  # one row per list
        counts.select("list", F.ceil(F.col("n") / CELL_ITEMS).cast("int").alias("rows"), F.ceil(F.col("q") / CELL_QUERIES).cast("int").alias("columns"))
    )
    mine = F.xxhash64("id")
    left = items.join(parts, "list").select("list", F.pmod(mine, "rows").alias("row"), F.explode(F.expr("sequence(0L, columns - 1L)")).alias("column"), "id", "vector")
    right = queries.join(parts, "list").select("list", F.explode(F.expr("sequence(0L, rows - 1L)")).alias("row"), F.pmod(mine, "columns").alias("column"), "id", "vector")

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(left) and len(right):
            width = max(matrix(t.column("vector")).shape[1] for t in (left, right))
            ids, vectors = _distinct(left, width)
            best = search(ids, vectors)
            for query, vector in zip(*_distinct(right, width)):
                near, scores = best(query, vector)
                found.append((np.full(len(near), query), near, scores))
            found = found[1:]
        query, near, scores = (np.concatenate(x) for x in zip(*found))
        return pa.table({"query_id": query, "vec_id": near, "score": scores.astype(np.int64 if score == "long" else np.float64)})

    keys = ["list", "row", "column"]
    return left.groupBy(keys).cogroup(right.groupBy(keys)).applyInArrow(run, RANKED.format(score))


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each query, ties to the smaller ``vec_id``."""
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    return np.lexsort((ids, -scores))[:k]
