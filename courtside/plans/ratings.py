"""Rating jobs over the staged team game logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.functions.latest import current_team_rows
from courtside.operators import ratings
from courtside.sources import tables


def team_elo_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Elo rating of every franchise over the whole history."""
    return ratings.elo_ratings(current_team_rows(tables.team_game_logs(spark, root)))


def simple_rating_system(spark: SparkSession, root: str) -> DataFrame:
    """Simple rating system of every team in every regular season."""
    return ratings.simple_rating_system(current_team_rows(tables.team_game_logs(spark, root)))
