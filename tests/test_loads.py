"""Load round trips: validation gates, idempotent reruns and single-date replacement."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from courtside.operators import box_scores as bxo
from courtside.plans import loads
from courtside.sources import sinks
from tests.compare import assert_same, spark_rows
from tests.conftest import data_root, duck


def _fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"courtside-{prefix}-")


def _partition_digests(path: str) -> dict[str, str]:
    out = {}
    for dirpath, _, files in os.walk(path):
        for name in files:
            if name.endswith(".parquet"):
                full = os.path.join(dirpath, name)
                with open(full, "rb") as fh:
                    out[os.path.relpath(full, path)] = hashlib.sha1(fh.read()).hexdigest()
    return out


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_player_backfill_matches_expected_and_is_idempotent(spark, size):
    root = data_root(size)
    location = os.path.join(_fresh("backfill"), "player_games")
    first = loads.backfill_player_game_logs(spark, root, location)
    assert_same(first, duck(root), loads.BACKFILL_PLAYER_GAME_LOGS_SQL)
    assert any(d.startswith("GAME_DATE=") for d in os.listdir(location))
    first_rows = spark_rows(first)
    again = loads.backfill_player_game_logs(spark, root, location)
    assert spark_rows(again) == first_rows
    ids = [r.GAME_ID for r in again.select("GAME_ID").limit(20).collect()]
    assert all(len(i) == 10 and i.startswith("00") for i in ids)


def test_team_backfill_matches_expected(spark):
    root = data_root("sf0.01")
    location = os.path.join(_fresh("backfill"), "team_games")
    assert_same(loads.backfill_team_game_logs(spark, root, location), duck(root), loads.BACKFILL_TEAM_GAME_LOGS_SQL)


def test_daily_load_replaces_only_its_date(spark):
    root = data_root("sf0.01")
    location = os.path.join(_fresh("daily"), "player_games")
    loads.backfill_player_game_logs(spark, root, location)
    day = spark.read.parquet(f"{root}/player_game_logs.parquet").agg(F.max("GAME_DATE")).first()[0]
    before = _partition_digests(location)
    rows = loads.daily_player_log_load(spark, root, day, location)
    assert_same(rows, duck(root), loads.DAILY_PLAYER_LOG_LOAD_SQL)
    after = _partition_digests(location)
    marker = f"GAME_DATE={day.isoformat()}"
    assert {k: v for k, v in before.items() if marker not in k} == {k: v for k, v in after.items() if marker not in k}
    day_rows = spark_rows(rows)
    again = loads.daily_player_log_load(spark, root, day, location)
    assert spark_rows(again) == day_rows


def test_daily_load_empties_a_date_without_rows(spark):
    root = data_root("sf0.01")
    location = os.path.join(_fresh("daily-empty"), "team_games")
    loads.backfill_team_game_logs(spark, root, location)
    day = spark.read.parquet(f"{root}/team_game_logs.parquet").agg(F.max("GAME_DATE")).first()[0]
    # A staging root that lacks the day, as if its records were withdrawn.
    staged = _fresh("staged")
    logs = spark.read.parquet(f"{root}/team_game_logs.parquet")
    logs.where(F.col("GAME_DATE") != F.lit(day)).write.parquet(f"{staged}/team_game_logs.parquet")
    rows = loads.daily_team_log_load(spark, staged, day, location)
    assert rows.count() == 0
    table = spark.read.parquet(location)
    assert table.where(F.col("GAME_DATE") == F.lit(day)).count() == 0
    assert table.count() > 0


def test_directory_load_keeps_snapshot_and_rejects_invalid(spark):
    root = data_root("odd")
    location = os.path.join(_fresh("directory"), "players")
    result = loads.load_player_directory_table(spark, root, location)
    assert_same(result.table, duck(root), loads.LOAD_PLAYER_DIRECTORY_SQL)
    dupes = {r.PERSON_ID: r["count"] for r in result.duplicates.collect()}
    expected = duck(root).execute(
        "SELECT PERSON_ID, count(*) FROM player_directory GROUP BY 1 HAVING count(*) > 1"
    ).fetchall()
    assert dupes == dict(expected)
    # A snapshot with a row lacking PERSON_ID, made up for the test.
    bad_root = _fresh("bad-directory")
    snap = spark.read.parquet(f"{root}/player_directory.parquet")
    broken = snap.limit(1).withColumn("PERSON_ID", F.lit(None).cast("bigint"))
    snap.unionByName(broken).write.parquet(f"{bad_root}/player_directory.parquet")
    with pytest.raises(sinks.LoadRejected):
        loads.load_player_directory_table(spark, bad_root, location)
    assert spark.read.parquet(location).count() == snap.count()


@pytest.mark.parametrize("result_set,sql", [
    ("PlayerStats", bxo.SYNC_PLAYER_BOX_SCORES_SQL),
    ("TeamStats", bxo.SYNC_TEAM_BOX_SCORES_SQL),
])
def test_box_score_sync_loads_valid_dates_and_reruns_clean(spark, result_set, sql):
    root = data_root("odd")
    location = os.path.join(_fresh("box"), result_set)
    first = loads.sync_box_scores(spark, root, result_set, location)
    assert first.written_dates
    assert_same(first.table, duck(root), sql)
    if result_set == "PlayerStats":
        assert first.quarantined.count() > 0
    missing = [r.GAME_DATE for r in first.missing_games.collect()]
    assert missing == sorted(missing)
    first_rows = spark_rows(first.table)
    second = loads.sync_box_scores(spark, root, result_set, location)
    assert second.written_dates == []
    assert spark_rows(second.table) == first_rows


def test_box_score_sync_replaces_a_damaged_date(spark):
    root = data_root("sf0.01")
    location = os.path.join(_fresh("box-repair"), "player_box_scores")
    first = loads.sync_box_scores(spark, root, "PlayerStats", location)
    day = first.written_dates[0]
    # Damage one date: keep only one of its rows.
    damaged = spark.createDataFrame(first.table.where(F.col("_GAME_DATE") == F.lit(day)).limit(1).collect(), first.table.schema)
    sinks.replace_dates(damaged, location, "_GAME_DATE")
    second = loads.sync_box_scores(spark, root, "PlayerStats", location)
    assert second.written_dates == [day]
    assert_same(second.table, duck(root), bxo.SYNC_PLAYER_BOX_SCORES_SQL)
    assert isinstance(day, dt.date)


def test_detail_repair_loads_once_and_repairs_a_damaged_date(spark):
    root = data_root("sf0.01")
    location = os.path.join(_fresh("details"), "player_game_details")
    first = loads.repair_player_details(spark, root, location)
    assert first.reloaded_dates
    expected_rows = spark.read.parquet(f"{root}/player_detail_logs.parquet").dropDuplicates(["GAME_ID", "PLAYER_ID"]).count()
    assert first.table.count() == expected_rows
    second = loads.repair_player_details(spark, root, location)
    assert second.reloaded_dates == []
    day = first.reloaded_dates[0]
    # Damage one date: keep only one of its rows.
    keep = spark.createDataFrame(
        first.table.where(F.col("_GAME_DATE") == F.lit(day)).limit(1).collect(), first.table.schema
    )
    sinks.replace_dates(keep, location, "_GAME_DATE")
    third = loads.repair_player_details(spark, root, location)
    assert third.reloaded_dates == [day]
    assert third.table.count() == expected_rows


def test_delete_dates_and_read_era_shards(spark):
    root = data_root("sf0.01")
    base = _fresh("shards")
    table = loads.backfill_team_game_logs(spark, root, os.path.join(base, "all"))
    schema = table.schema
    rows = spark.createDataFrame(table.collect(), schema)
    for era in ("B2000", "A2000"):
        sinks.replace_table(rows.where(F.col("era") == era), os.path.join(base, era), "GAME_DATE")
    both = sinks.read_shards(spark, [os.path.join(base, "B2000"), os.path.join(base, "A2000")], schema)
    assert spark_rows(both) == spark_rows(rows)
    days = sorted({r.GAME_DATE for r in rows.where(F.col("era") == "A2000").select("GAME_DATE").limit(2).collect()})
    sinks.delete_dates(spark, os.path.join(base, "A2000"), schema, "GAME_DATE", days)
    left = sinks.read_partitioned(spark, os.path.join(base, "A2000"), schema)
    assert left.where(F.col("GAME_DATE").isin(days)).count() == 0
    assert left.count() == rows.where((F.col("era") == "A2000") & ~F.col("GAME_DATE").isin(days)).count()


def test_daily_load_creates_a_missing_table(spark):
    root = data_root("sf0.001")
    location = os.path.join(_fresh("daily-new"), "player_games")
    rows = loads.daily_player_log_load(spark, root, None, location)
    assert_same(rows, duck(root), loads.DAILY_PLAYER_LOG_LOAD_SQL)
    assert rows.count() > 0


def test_detail_repair_reloads_changed_values_on_request(spark):
    root, location = _fresh("details"), os.path.join(_fresh("repair"), "details")
    source = data_root("sf0.01")
    spark.read.parquet(f"{source}/player_game_logs.parquet").write.parquet(f"{root}/player_game_logs.parquet")
    details = spark.read.parquet(f"{source}/player_detail_logs.parquet")
    details.write.parquet(f"{root}/player_detail_logs.parquet")
    loads.repair_player_details(spark, root, location)
    assert loads.repair_player_details(spark, root, location, compare_values=True).reloaded_dates == []
    # One corrected value, made up for the test; the date's count stays the same.
    first = details.orderBy("GAME_ID", "PLAYER_ID").first()
    own = (F.col("GAME_ID") == first.GAME_ID) & (F.col("PLAYER_ID") == first.PLAYER_ID)
    changed = details.withColumn("PTS", F.when(own, F.lit(99)).otherwise(F.col("PTS")).cast("long"))
    changed.write.mode("overwrite").parquet(f"{root}/player_detail_logs.parquet")
    assert loads.repair_player_details(spark, root, location).reloaded_dates == []
    found = loads.repair_player_details(spark, root, location, compare_values=True)
    assert [d.isoformat() for d in found.reloaded_dates] == [first.GAME_DATE.split("T")[0]]
    assert found.table.where(own).first().PTS == 99
