"""Leaderboard jobs over the staged player game logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.latest import current_player_rows
from courtside.operators import leaderboards as lb
from courtside.sources import tables


def _current(spark: SparkSession, root: str) -> DataFrame:
    return current_player_rows(tables.player_game_logs(spark, root))


def career_points_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Career regular-season points leaderboard."""
    return lb.career_totals(_current(spark, root), "PTS")


def career_assists_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Career regular-season assists leaderboard."""
    return lb.career_totals(_current(spark, root), "AST")


def career_rebounds_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Career regular-season rebounds leaderboard."""
    return lb.career_totals(_current(spark, root), "REB")


def career_blocks_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Career regular-season blocks leaderboard."""
    return lb.career_totals(_current(spark, root), "BLK")


def career_steals_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Career regular-season steals leaderboard."""
    return lb.career_totals(_current(spark, root), "STL")


def career_threes_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Career regular-season made three-pointers leaderboard."""
    return lb.career_totals(_current(spark, root), "FG3M")


def career_minutes_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Career regular-season minutes leaderboard."""
    return lb.career_totals(_current(spark, root), "MIN")


def career_triple_doubles(spark: SparkSession, root: str) -> DataFrame:
    """Career regular-season triple-double leaderboard."""
    return lb.career_triple_doubles(_current(spark, root))


def three_point_leaders(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Top career regular-season three-point makers with games and minutes."""
    return lb.three_point_leaders(_current(spark, root), n)


def five_three_games(spark: SparkSession, root: str, made: int = 5) -> DataFrame:
    """Per player, games with at least five made threes."""
    return lb.high_three_games(_current(spark, root), made)


def efficient_playoff_scorers(spark: SparkSession, root: str, pts: int = 25, pct: float = 0.5, n: int = 20) -> DataFrame:
    """Top names by playoff games with 25+ points on 50%+ shooting."""
    return lb.efficient_scoring_games(_current(spark, root), pts, pct, n)


def playoff_triple_double_club(spark: SparkSession, root: str, at_least: int = 10) -> DataFrame:
    """Names with at least ten playoff triple-doubles."""
    return lb.playoff_triple_doubles(_current(spark, root), at_least)


def all_round_playoff_runs(spark: SparkSession, root: str) -> DataFrame:
    """Playoff runs reaching 600 points, 200 rebounds, 175 assists and 40 steals."""
    return lb.playoff_runs(_current(spark, root))


def milestone_seasons(spark: SparkSession, root: str, pts: int = 2000, n: int = 20) -> DataFrame:
    """Top names by regular seasons with at least 2,000 points."""
    return lb.milestone_seasons(_current(spark, root), pts, n)


def player_season_totals(spark: SparkSession, root: str) -> DataFrame:
    """Games and counting totals per player, season and season type."""
    return lb.player_season_totals(_current(spark, root))


def player_plus_minus_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Career regular-season plus-minus leaderboard since it is recorded."""
    recorded = F.expr("try_cast(substr(SEASON_ID, 2) as int)") >= lb.PLUS_MINUS_SINCE
    return lb.career_totals(_current(spark, root).where(recorded), "PLUS_MINUS")
