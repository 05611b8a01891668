"""Reconciliation and data-quality jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.functions.latest import current_player_rows, current_team_rows
from courtside.operators import quality
from courtside.schemas import GAME_LOG_REQUIRED
from courtside.sources import tables


def player_rows_per_date(spark: SparkSession, root: str) -> DataFrame:
    """Current player game-log rows per game date."""
    return quality.rows_per_date(current_player_rows(tables.player_game_logs(spark, root)))


def detail_rows_per_season(spark: SparkSession, root: str) -> DataFrame:
    """Distinct staged detail-log rows per season year."""
    return quality.detail_rows_per_season(tables.player_detail_logs(spark, root))


def directory_duplicate_ids(spark: SparkSession, root: str) -> DataFrame:
    """Person ids on more than one directory row."""
    return quality.duplicate_keys(tables.player_directory(spark, root), ["PERSON_ID"])


def required_field_nulls(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the required game-log columns."""
    logs = {
        tables.PLAYER_GAME_LOGS: tables.player_game_logs(spark, root),
        tables.TEAM_GAME_LOGS: tables.team_game_logs(spark, root),
    }
    return quality.null_counts(logs, {name: GAME_LOG_REQUIRED for name in logs})


def team_player_points_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Team game points that differ from the sum of the players' points."""
    return quality.team_player_points_mismatch(
        current_team_rows(tables.team_game_logs(spark, root)),
        current_player_rows(tables.player_game_logs(spark, root)),
    )


def log_players_missing_from_directory(spark: SparkSession, root: str) -> DataFrame:
    """Game-log players absent from the player directory."""
    return quality.players_missing_from_directory(
        tables.player_game_logs(spark, root), tables.player_directory(spark, root)
    )


def namesake_report(spark: SparkSession, root: str) -> DataFrame:
    """Player names shared by different ids."""
    return quality.namesake_report(tables.player_game_logs(spark, root))


def directory_year_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Directory first/last years that disagree with the game logs."""
    return quality.directory_year_mismatch(tables.player_directory(spark, root), tables.player_game_logs(spark, root))


def box_score_completeness_check(spark: SparkSession, root: str) -> DataFrame:
    """Gate: every indexed game since 1996-10-01 has a landed document."""
    return quality.box_score_completeness(tables.team_game_logs(spark, root), tables.box_score_docs(spark, root))


def detail_value_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Values of the detail logs that disagree with the current game logs."""
    return quality.detail_value_mismatches(current_player_rows(tables.player_game_logs(spark, root)), tables.player_detail_logs(spark, root))
