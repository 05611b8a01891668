"""Landing and staging round trips: documents, staged JSON lines and key folders."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.schemas import PLAYER_BOX_RECORD, PLAYER_GAMES
from courtside.sources import landing, payloads, tables
from tests.compare import spark_rows
from tests.conftest import data_root

KEYS = ["season", "game_id"]


def test_landed_documents_round_trip_with_leading_zeros(spark):
    root = data_root("odd")
    docs = payloads.latest_documents(tables.box_score_docs(spark, root))
    path = os.path.join(tempfile.mkdtemp(prefix="courtside-landing-"), "docs")
    landing.land_payloads(docs, path, KEYS)
    back = landing.read_payloads(spark, path, KEYS)
    assert spark_rows(back.select(*KEYS, "body")) == spark_rows(docs.select(*KEYS, "body"))
    assert all(r.game_id.startswith("00") for r in back.select("game_id").collect())
    scanned = landing.scan_payloads(spark, path, KEYS, "PlayerStats", PLAYER_BOX_RECORD)
    expected = payloads.records(docs, "PlayerStats", keys=KEYS)
    assert spark_rows(scanned) == spark_rows(expected)


def test_landing_a_key_again_replaces_only_that_key(spark):
    root = data_root("sf0.01")
    docs = payloads.latest_documents(tables.box_score_docs(spark, root)).select(*KEYS, "body")
    path = os.path.join(tempfile.mkdtemp(prefix="courtside-landing-"), "docs")
    landing.land_payloads(docs, path, KEYS)
    first = docs.orderBy("game_id").first()
    # A refetched document for one game, made up for the test.
    newer = spark.createDataFrame([(first.season, first.game_id, '{"PlayerStats":[],"TeamStats":[]}')], docs.schema)
    landing.land_payloads(newer, path, KEYS)
    back = landing.read_payloads(spark, path, KEYS)
    assert back.count() == docs.count()
    assert back.where(F.col("game_id") == first.game_id).first().body == '{"PlayerStats":[],"TeamStats":[]}'


def test_staged_rows_round_trip_and_counts(spark):
    root = data_root("sf0.01")
    logs = tables.player_game_logs(spark, root).withColumn("season", F.substring("SEASON_ID", 2, 4))
    path = os.path.join(tempfile.mkdtemp(prefix="courtside-staged-"), "staged")
    landing.write_staged(logs, path, ["season"])
    schema = T.StructType(
        [*PLAYER_GAMES.fields, T.StructField("_FETCHED_AT", T.TimestampType()), T.StructField("season", T.StringType())]
    )
    back = landing.scan_staged(spark, path, schema, ["season"]).select(*logs.columns)
    assert spark_rows(back) == spark_rows(logs)
    counts = {r.season: r.rows for r in landing.staged_counts(spark, path, ["season"]).collect()}
    expected = {r.season: r["count"] for r in logs.groupBy("season").count().collect()}
    assert counts == expected


def test_union_season_types_tags_both_sides(spark):
    root = data_root("sf0.001")
    logs = tables.team_game_logs(spark, root).drop("_SEASON_TYPE")
    both = landing.union_season_types(logs, logs.limit(3))
    got = {r._SEASON_TYPE: r["count"] for r in both.groupBy("_SEASON_TYPE").count().collect()}
    assert got == {"Regular Season": logs.count(), "Playoffs": 3}
