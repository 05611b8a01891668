"""Jobs on what players are worth, over the staged game logs, box-score documents and the directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.latest import current_player_rows, current_team_rows
from courtside.operators import player_value as pv
from courtside.operators import plus_minus
from courtside.session import checkpoint_root, tables_root
from courtside.sources import payloads, tables
from courtside.sources.releases import Releases

PROFILES = "player_profiles"


def _players(spark: SparkSession, root: str) -> DataFrame:
    return current_player_rows(tables.player_game_logs(spark, root))


def adjusted_player_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Adjusted plus-minus of every player in every regular season."""
    return plus_minus.adjusted_player_ratings(_players(spark, root))


def career_scoring_record(spark: SparkSession, root: str) -> DataFrame:
    """Who held the record for career regular-season points, and when."""
    return pv.career_scoring_record(_players(spark, root))


def player_absence_impact(spark: SparkSession, root: str) -> DataFrame:
    """Wins and margins of teams with and without each player."""
    return pv.player_absence_impact(_players(spark, root), current_team_rows(tables.team_game_logs(spark, root)))


def player_scoring_projections(spark: SparkSession, root: str) -> DataFrame:
    """Projected and actual points per 36 minutes, past seasons and the coming one."""
    return pv.player_scoring_projections(_players(spark, root))


def player_advanced_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Season means of the advanced box-score ratings of every player."""
    docs = payloads.latest_documents(tables.box_score_docs(spark, root)).withColumnRenamed("game_id", "landed_game_id")
    return pv.player_advanced_seasons(payloads.records(docs, "PlayerStats"), tables.team_game_logs(spark, root))


def player_profiles(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Publish one profile per player as JSON lines, for a website or an API to serve; returns the profiles."""
    checkpoint_root(spark)
    profiles = pv.player_profiles(tables.player_directory(spark, root), _players(spark, root)).checkpoint()
    release = Releases(spark, location or f"{tables_root(spark, root)}/profiles")
    line = F.to_json(F.struct(*profiles.columns), {"ignoreNullFields": "false"})
    release.write_lines(PROFILES, profiles.select(line.alias("value")), [])
    release.publish()
    return profiles
