"""Publishing the analytical models: order, kinds, and published contents."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from courtside.plans import leaderboards, models
from tests.compare import spark_rows
from tests.conftest import data_root


def test_publish_builds_all_models_in_dependency_order(spark):
    root = data_root("sf0.01")
    manifest, checks = models.publish(spark, root, tempfile.mkdtemp(prefix="courtside-models-"))
    rows = manifest.orderBy("build_order").collect()
    assert len(rows) == 29
    seen = {"player_rows", "team_rows"}
    for r in rows:
        deps = [d for d in r.depends_on.split(",") if d]
        assert all(d in seen for d in deps), r
        seen.add(r.model)
        assert (r.location is not None) == (r.kind == "table")
    assert sum(r.kind == "table" for r in rows) == 10
    published = spark.table("career_points_leaders")
    assert spark_rows(published) == spark_rows(leaderboards.career_points_leaders(spark, root))
    failures = {(r.model, r.test): r.failures for r in checks.collect()}
    assert failures[("seed_ids", "not_null")] == 1
    assert failures[("seed_ids", "unique")] == 0
    assert failures[("filter_seed", "not_null")] == 0


def test_data_tests_report_every_key_column(spark):
    found = {(r.model, r.test): (r.failures, r.passed) for r in models.model_data_tests(spark, data_root("sf0.01")).collect()}
    assert len(found) == 2 * len(models.KEY_COLUMNS)
    assert found["seed_ids", "not_null"] == (1, False) and found["seed_ids", "unique"] == (0, True)
    assert all(passed for (model, _), (_, passed) in found.items() if model.startswith(("career", "finals", "filter")))


def test_another_session_sees_rows_landed_after_publishing(spark):
    root, place = tempfile.mkdtemp(prefix="courtside-landed-"), tempfile.mkdtemp(prefix="courtside-models-")
    for name in ("player_game_logs", "team_game_logs"):
        spark.read.parquet(f"{data_root('sf0.001')}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    models.publish(spark, root, place)
    before = spark.table("five_three_games").count()
    # One more player game with five threes, made up for the test.
    row = spark.read.parquet(f"{root}/player_game_logs.parquet").where("_SEASON_TYPE = 'Regular Season'").limit(1)
    row.withColumns({"PLAYER_ID": F.lit(-5).cast("long"), "FG3M": F.lit(5).cast("long")}).write.mode("append").parquet(f"{root}/player_game_logs.parquet")
    other = spark.newSession()
    models.open_models(other, root, place)
    assert other.table("five_three_games").count() == before + 1
    assert other.table("career_threes_leaders").where("id = -5").isEmpty()
    models.publish(other, root, place)
    assert other.table("career_threes_leaders").where("id = -5").count() == 1
