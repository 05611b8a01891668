"""Finals jobs: last dates, matchups, series rows and the questions asked of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.functions.latest import current_player_rows, current_team_rows
from courtside.operators import finals as fo
from courtside.sources import tables


def _teams(spark: SparkSession, root: str) -> DataFrame:
    return current_team_rows(tables.team_game_logs(spark, root))


def _players(spark: SparkSession, root: str) -> DataFrame:
    return current_player_rows(tables.player_game_logs(spark, root))


def _finals_players(spark: SparkSession, root: str) -> DataFrame:
    return fo.finals_player_rows(_players(spark, root), _teams(spark, root))


def finals_dates(spark: SparkSession, root: str) -> DataFrame:
    """Last playoff game date of every season."""
    return fo.final_dates(_teams(spark, root))


def finals_matchups(spark: SparkSession, root: str) -> DataFrame:
    """Finals winner and loser of every season."""
    return fo.final_matchups(_teams(spark, root))


def finals_player_rows(spark: SparkSession, root: str) -> DataFrame:
    """Player rows of every finals series."""
    return _finals_players(spark, root)


def finals_team_rows(spark: SparkSession, root: str) -> DataFrame:
    """Team rows of every finals series."""
    return fo.finals_team_rows(_teams(spark, root))


def finals_series_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per season, the finals pairing, games and wins of each finalist."""
    return fo.finals_series_summary(_teams(spark, root))


def active_finals_veterans(spark: SparkSession, root: str, season_id: str = "22024", games: int = 10) -> DataFrame:
    """Finals veterans whose name appears in a given regular season."""
    players = _players(spark, root)
    return fo.active_finals_veterans(fo.finals_player_rows(players, _teams(spark, root)), players, season_id, games)


def finals_shot_volume(spark: SparkSession, root: str, attempts: int = 150) -> DataFrame:
    """Finals series with at least 150 field-goal attempts by one player."""
    return fo.finals_shot_volume(_finals_players(spark, root), attempts)


def finals_podium(spark: SparkSession, root: str) -> DataFrame:
    """Top three finals performers for eight statistics, in one row."""
    return fo.finals_podium(_finals_players(spark, root))


def finals_ppg_bos(spark: SparkSession, root: str, team: str = "BOS", n: int = 15) -> DataFrame:
    """Top finals scorers per game of one team (default BOS)."""
    return fo.finals_ppg(_finals_players(spark, root), team, n)


def finals_threes_bos(spark: SparkSession, root: str, team: str = "BOS") -> DataFrame:
    """Made threes in finals of one team's players (default BOS)."""
    return fo.finals_threes(_finals_players(spark, root), team)
