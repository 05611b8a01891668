"""Staged records, releases of several tables, and the rebuild of all game tables."""

from __future__ import annotations

import json
import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from courtside.plans import loads
from courtside.sources import landing, tables
from courtside.sources.records import record_lines
from courtside.sources.releases import Releases
from tests.compare import spark_rows

DOCS = "season string, game_date string, game_id string, fetched_at timestamp, body string"
#: Bodies made up for the tests: odd numbers, line breaks, repeated and unknown fields, and broken JSON.
BODY = (
    '{"PlayerStats":\r\n[{"PLAYER_NAME":"Zo\\u00eb \\n B","MIN":null,"PIE":3.50,"BIG":12345678901234567890123,"E":1E400,"PIE":0.10},'
    '\n\n 7, {"PLAYER_NAME":5,"deep":{"a":[1,"1"]},"_GAME_DATE":"x"}], "TeamStats":[{"TEAM_NAME":"\\ud800"}]}'
)
BROKEN = ["", None, "{", '{"PlayerStats":[]} trailing', '{"PlayerStats":[{"PIE":NaN}]}', "[" * 100_000]


def _folder() -> str:
    return tempfile.mkdtemp(prefix="courtside-league-")


def _documents(spark, bodies, day="2024-01-02"):
    return spark.createDataFrame([("2023-24", day, f"00{i}", None, body) for i, body in enumerate(bodies)], DOCS)


def test_records_keep_every_field_and_digit(spark):
    rows = record_lines(_documents(spark, [BODY, "[]", '{"PlayerStats":{}}', *BROKEN])).collect()
    records = [r for r in rows if r.record is not None]
    assert [(r.entity, r.position, r.name, r.fields) for r in records] == [("player", 1, "Zoë \n B", 6), ("player", 3, None, 3), ("team", 1, "?", 2)]
    assert not any("\n" in r.record or "\r" in r.record for r in records)
    exact = json.loads(records[0].record, parse_float=str, parse_int=str)
    assert exact == {"PLAYER_NAME": "Zoë \n B", "MIN": None, "PIE": "0.10", "BIG": "12345678901234567890123", "E": "1E400", "_GAME_DATE": "2024-01-02"}
    assert json.loads(records[1].record) == {"PLAYER_NAME": 5, "deep": {"a": [1, "1"]}, "_GAME_DATE": "2024-01-02"}
    assert sorted(r.game_id for r in rows if r.record is None) == [f"00{i}" for i in range(3, 9)]


def test_landed_document_with_line_breaks_stays_whole(spark):
    path = os.path.join(_folder(), "docs")
    landing.land_payloads(_documents(spark, [BODY]), path, ["season", "game_id"])
    back = landing.read_payloads(spark, path, ["season", "game_id"]).collect()
    assert [(r.game_id, r.body) for r in back] == [("000", BODY)]


def test_release_changes_all_tables_or_none(spark):
    base = _folder()
    release = Releases(spark, base)
    days = spark.range(20).select(F.expr("date_add(DATE'2024-01-01', int(id % 3))").alias("day"), "id")
    assert release.read("a", days.schema).count() == 0
    release.write("a", days, "day", ["id"])
    release.write("b", days.limit(2))
    assert release.publish() == 1
    # A job that stops before it publishes leaves both tables alone.
    stopped = Releases(spark, base)
    stopped.write("a", days.limit(1), "day")
    assert spark_rows(release.read("a", days.schema)) == spark_rows(days)
    # Equal rows in another order keep their folder; only the changed table moves.
    release.write("a", days.orderBy(F.desc("id")), "day")
    release.write("b", days.limit(3))
    folder = release.latest()[1]["a"].folder
    assert release.publish() == 2 and release.latest()[1]["a"].folder == folder and release.read("b", days.schema).count() == 3
    release.write("b", days.limit(3))
    assert release.publish() == 2


def test_release_tells_keys_apart_that_read_as_one_number(spark):
    release = Releases(spark, _folder())
    for number, game in enumerate(["01", "1"], start=1):
        release.write_lines("a", spark.createDataFrame([(game, "{}")], "game string, value string"), ["game"])
        assert release.publish() == number


def test_sync_drops_dates_whose_latest_document_is_invalid(spark):
    root, base = _folder(), _folder()
    day = F.lit("2024-01-02").cast("date")
    spark.range(2).select(F.format_string("00%d", "id").alias("GAME_ID"), F.date_add(day, F.col("id").cast("int")).alias("GAME_DATE")).write.parquet(f"{root}/{tables.TEAM_GAME_LOGS}.parquet")
    good = '{"TeamStats":[{"GAME_ID":"00%d","TEAM_ID":1}]}'
    docs = _documents(spark, [good % 0, good % 1]).withColumn("fetched_at", F.lit("2024-02-01").cast("timestamp"))
    docs.write.parquet(f"{root}/{tables.BOX_SCORE_DOCS}.parquet")
    assert loads.sync_box_scores(spark, root, "TeamStats", f"{base}/t").table.count() == 2
    later = _documents(spark, ["{"]).withColumn("fetched_at", F.lit("2024-03-01").cast("timestamp"))
    later.write.mode("append").parquet(f"{root}/{tables.BOX_SCORE_DOCS}.parquet")
    assert [r.GAME_ID for r in loads.sync_box_scores(spark, root, "TeamStats", f"{base}/t").table.collect()] == ["001"]
