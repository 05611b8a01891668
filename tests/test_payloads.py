"""Strict reading of box-score documents. All bodies here are made up for the test."""

from __future__ import annotations

import os

import pytest

from courtside.plans import loads
from courtside.sources import payloads, sinks, tables
from tests.conftest import data_root

PLAYERS = '{"PlayerStats":[%s],"TeamStats":[]}'
NOT_JSON = ['{"a":1} x', '{"a":1}{"a":2}', '{"a":1},{"a":2}', "1],[2", "", None]


@pytest.fixture(scope="module")
def read(spark):
    def documents(*bodies):
        rows = [(f"g{i}", i, body) for i, body in enumerate(bodies)]
        return spark.createDataFrame(rows, "doc string, fetched_at int, body string")

    return documents


def test_text_around_a_value_is_not_json(read):
    docs = read(*NOT_JSON, "null", PLAYERS % "").withColumnRenamed("doc", "game_id")
    found = {(r.fetched_at, r.problem) for r in payloads.violations(docs).collect()}
    assert found == {(i, "malformed") for i in range(len(NOT_JSON))}
    assert payloads.records(read(*NOT_JSON), "PlayerStats").count() == 0


def test_values_of_another_type_become_null(read):
    docs = read(PLAYERS % '{"GAME_ID":17,"PLAYER_ID":3.5,"PLAYER_NAME":true,"PIE":"NaN","PACE":3,"POSS":"7"}, {"GAME_ID":"0017","POSS":7}')
    rows = [(r.GAME_ID, r.PLAYER_ID, r.PLAYER_NAME, r.PIE, r.PACE, r.POSS) for r in payloads.records(docs, "PlayerStats").collect()]
    assert rows == [(None, None, None, None, 3.0, None), ("0017", None, None, None, None, 7)]


@pytest.mark.parametrize(
    ("record", "valid"),
    [
        ('{"GAME_ID":"1","PLAYER_ID":3,"PACE":1.5,"POSS":null}', True),
        ('{"GAME_ID":"1","PLAYER_ID":3.5}', False),
        ('{"GAME_ID":1,"PLAYER_ID":3}', False),
        ('{"GAME_ID":"1","PLAYER_ID":3,"NEW":1}', False),
        ('{"PLAYER_ID":3}', False),
        ("5", False),
        ("", True),
    ],
)
def test_only_exact_types_may_be_loaded(read, record, valid):
    assert payloads.checked_documents(read(PLAYERS % record), "PlayerStats").first().valid == valid


def test_bodies_are_scanned_and_parsed_once(spark):
    docs = tables.box_score_docs(spark, data_root("sf0.001"))
    for found in (payloads.violations(docs), payloads.records(docs.withColumnRenamed("game_id", "doc"), "TeamStats")):
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("parseJson") == 1 and plan.count("Relation") == 1, plan


def test_a_complete_load_stops_at_a_missing_document(spark, scratch_dir):
    location = os.path.join(scratch_dir, "strict_boxes")
    missing = loads.sync_box_scores(spark, data_root("sf0.01"), "PlayerStats", location).missing_games
    assert missing.count() == spark.read.parquet(f"{location}_missing_games").count() > 0
    with pytest.raises(sinks.LoadRejected, match=missing.first().GAME_ID):
        loads.sync_box_scores(spark, data_root("sf0.01"), "PlayerStats", location + "_2", require_complete=True)
    assert not os.path.exists(location + "_2")
