"""Team record jobs over the staged team game logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.functions.latest import current_team_rows
from courtside.operators import team_records as tr
from courtside.sources import tables


def _teams(spark: SparkSession, root: str) -> DataFrame:
    return current_team_rows(tables.team_game_logs(spark, root))


def season_standings(spark: SparkSession, root: str) -> DataFrame:
    """Regular-season standings of every team in every season."""
    return tr.season_standings(_teams(spark, root))


def opening_win_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Unbeaten runs from each team-season's first game."""
    return tr.opening_win_streaks(_teams(spark, root))


def longest_win_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Longest regular-season win streak of each team-season."""
    return tr.longest_win_streaks(_teams(spark, root))


def head_to_head_records(spark: SparkSession, root: str) -> DataFrame:
    """All-time head-to-head records by season type."""
    return tr.head_to_head_records(_teams(spark, root))


def playoff_series_results(spark: SparkSession, root: str) -> DataFrame:
    """Every playoff series with games, wins and the series winner."""
    return tr.playoff_series_results(_teams(spark, root))


def season_series_sweeps(spark: SparkSession, root: str) -> DataFrame:
    """Playoff series won without a loss."""
    return tr.season_series_sweeps(_teams(spark, root))


def back_to_back_fatigue(spark: SparkSession, root: str) -> DataFrame:
    """Win rates of teams on the second of two game days in a row, against rested opponents."""
    return tr.back_to_back_fatigue(_teams(spark, root))


def team_identity_history(spark: SparkSession, root: str) -> DataFrame:
    """The periods in which each franchise played under one name and abbreviation."""
    return tr.team_identity_history(_teams(spark, root))


def team_four_factors(spark: SparkSession, root: str) -> DataFrame:
    """Shooting, turnovers, rebounds and free throws of teams and their opponents per season."""
    return tr.team_four_factors(_teams(spark, root))
