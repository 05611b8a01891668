"""Player sequence jobs: milestones, rolling form, rookie playoffs, teammate lines, podium."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.functions.latest import current_player_rows
from courtside.operators import player_form as pf
from courtside.sources import tables


def _current(spark: SparkSession, root: str) -> DataFrame:
    return current_player_rows(tables.player_game_logs(spark, root))


def career_milestone_games(spark: SparkSession, root: str, threshold: int = 1000) -> DataFrame:
    """The game in which each player crossed a career points milestone."""
    return pf.career_milestone_games(_current(spark, root), threshold)


def rolling_scoring_form(spark: SparkSession, root: str) -> DataFrame:
    """Ten-game rolling scoring average of every player game."""
    return pf.rolling_scoring_form(_current(spark, root))


def teammate_triple_doubles(spark: SparkSession, root: str, pts: int = 20, players: int = 2) -> DataFrame:
    """Games with two or more teammates at 20/10/10."""
    return pf.teammate_triple_doubles(_current(spark, root), pts, players)


def rookie_playoff_points(spark: SparkSession, root: str, since: str = "42000", pts: int = 85) -> DataFrame:
    """Rookies who scored 85+ playoff points, from the 2000 playoffs on."""
    return pf.rookie_playoff_points(_current(spark, root), since, pts)


def period_podium(spark: SparkSession, root: str, start: str = "2021-01-20", end: str = "2025-01-20") -> DataFrame:
    """Top three regular-season names in a date range for five statistics."""
    return pf.period_podium(_current(spark, root), start, end)


def teammate_pair_records(spark: SparkSession, root: str) -> DataFrame:
    """Games and wins together of every pair of teammates."""
    return pf.teammate_pair_records(_current(spark, root))
