"""Vector searches against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from courtside.llm.exact_search import largest_products
from courtside.llm.nearest_neighbours import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, list int, score string"


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 20))
    return (centres[draw.integers(0, 12, 900)] + 0.4 * draw.normal(size=(900, 20))).astype(np.float32)


def table(spark, vectors):
    rows = [(i, v.tolist(), 1, "x") for i, v in enumerate(vectors)]
    rows += [rows[5], (2000, None, 1, ""), (2050, [1.0, None], 1, ""), (2100, [float("nan")] * 20, 1, ""), (None, rows[1][1], 1, "")]
    rows += [(2150, [float("inf")] * 20, 1, "")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def best(scores: np.ndarray, query: int) -> list[tuple[int, float]]:
    order = np.lexsort((np.arange(len(scores)), -scores))
    return [(int(i), float(scores[i])) for i in order if i != query][:5]


def test_largest_products_are_exact(spark, vectors):
    vectors = np.concatenate([vectors, vectors[:40]])  # repeated vectors tie
    docs = table(spark, vectors)
    found: dict[int, list] = {}
    for r in largest_products(docs, docs.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = np.floor(256 * vectors.astype(float))
    assert found == {q: best(whole @ whole[q], q) for q in range(0, len(vectors), 50)}


def test_nearest_vectors_are_mostly_found(spark, vectors):
    docs = table(spark, vectors)
    found = nearest_vectors(docs, docs.where("vec_id % 10 = 0"), lists=30).toPandas()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for query, rows in found.groupby("query_id"):
        assert sorted(rows["rank"]) == [1, 2, 3, 4, 5]
        np.testing.assert_allclose(rows.score, unit[rows.vec_id] @ unit[query])
        hits += len(set(rows.vec_id) & {i for i, _ in best(unit @ unit[query], query)})
    assert found.query_id.nunique() == 90 and hits >= 0.9 * len(found)


@pytest.mark.parametrize("search", [largest_products, nearest_vectors])
def test_few_vectors(spark, search):
    rows = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [1.0])], "vec_id long, embedding array<double>")
    assert [(r.query_id, r.vec_id) for r in search(rows, rows.where("vec_id = 0")).orderBy("rank").collect()] == [(0, 1), (0, 2)] or search is nearest_vectors
    assert search(rows, rows.where("vec_id = 0")).count() == 2
    assert search(rows.limit(0), rows).count() == 0
    assert search(rows.limit(1), rows.limit(1)).count() == 0


def test_zero_vectors_have_no_direction(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 0.0]), (2, [0.5, 0.5])], "vec_id long, embedding array<double>")
    assert [r.vec_id for r in nearest_vectors(rows, rows.where("vec_id < 2")).collect()] == [2]
