"""What a load refuses to write, and where its table lies."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from courtside.session import tables_root
from courtside.sources import sinks

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])


@pytest.mark.parametrize(
    ("query", "problems"),
    [
        ("SELECT 1 AS id, 'a' AS name", set()),
        ("SELECT 3.0 AS id, 'a' AS name", set()),
        ("SELECT 3.7 AS id, 'a' AS name", {"id: bad value"}),
        ("SELECT 'x' AS id, 'a' AS name", {"id: bad value"}),
        ("SELECT CAST(NULL AS INT) AS id, 'a' AS name", {"id: required"}),
        ("SELECT 1 AS id, 'a' AS name, 2 AS other", {"other: unknown column"}),
        ("SELECT 1 AS id", {"name: missing column"}),
    ],
)
def test_only_rows_that_fit_unchanged_are_valid(spark, query, problems):
    _, violations = sinks.conform(spark.sql(query), SCHEMA, ["id"])
    assert {r.problem for r in violations.collect()} == problems
    if problems:
        with pytest.raises(sinks.LoadRejected):
            sinks.require_valid(violations, "made-up rows")


def test_tables_of_one_source_lie_in_one_place(spark, tmp_path, monkeypatch):
    place = tables_root(spark, f"file://{tmp_path}/landing")
    assert place == tables_root(spark, f"{tmp_path}/landing")
    monkeypatch.chdir(tmp_path)
    assert place == tables_root(spark, f"file://{tmp_path}/landing")
    assert os.path.basename(place) != os.path.basename(tables_root(spark, f"{tmp_path}/other"))
