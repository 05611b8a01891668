"""Box-score document jobs: typed records, violations, minutes, counts and plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.functions.latest import current_player_rows
from courtside.operators import box_scores as bx
from courtside.operators import quality
from courtside.sources import payloads, tables


def box_score_player_records(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per PlayerStats record of every landed document, whose own game id is ``landed_game_id``."""
    docs = tables.box_score_docs(spark, root).withColumnRenamed("game_id", "landed_game_id")
    return payloads.records(docs, "PlayerStats")


def box_score_team_records(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per TeamStats record of every landed document, whose own game id is ``landed_game_id``."""
    docs = tables.box_score_docs(spark, root).withColumnRenamed("game_id", "landed_game_id")
    return payloads.records(docs, "TeamStats")


def box_score_doc_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every schema violation of the landed documents, for quarantine."""
    return payloads.violations(tables.box_score_docs(spark, root))


def box_score_minutes_parse(spark: SparkSession, root: str) -> DataFrame:
    """Seconds played of the player records of each game's latest document."""
    return bx.minutes_parse(tables.box_score_docs(spark, root))


def staged_box_rows_per_date(spark: SparkSession, root: str) -> DataFrame:
    """Staged records per game date and entity, from the latest documents."""
    return bx.staged_rows_per_date(tables.box_score_docs(spark, root))


def box_score_sync_plan(spark: SparkSession, root: str, loaded: DataFrame | None = None) -> DataFrame:
    """Per-date plan for the player box-score table: skip, create or replace.

    Without ``loaded`` the plan is taken against the table a sync over the same
    landed documents would hold.
    """
    docs = tables.box_score_docs(spark, root)
    team_logs = tables.team_game_logs(spark, root)
    checked = bx.checked_documents(docs, team_logs, "PlayerStats")
    if loaded is None:
        loaded, _ = bx.staged_records(checked)
    return bx.box_score_sync_plan(checked, team_logs, loaded)


def detail_repair_plan(spark: SparkSession, root: str, loaded: DataFrame | None = None) -> DataFrame:
    """Per-date plan for the detail-log table: skip or reload.

    ``loaded`` has GAME_DATE and loaded (row count); by default nothing is loaded.
    """
    expected = quality.rows_per_date(current_player_rows(tables.player_game_logs(spark, root))).withColumnRenamed(
        "rows", "expected"
    )
    staged = bx.detail_counts(tables.player_detail_logs(spark, root))
    if loaded is None:
        loaded = spark.createDataFrame([], "GAME_DATE date, loaded bigint")
    return bx.detail_repair_plan(expected, staged, loaded)
