"""Ingest planning jobs: season decoding, calendar, eras, game index and fetch lists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import ingest
from courtside.sources import tables


def decode_season_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every season id of the game logs decoded."""
    return ingest.decode_season_ids(tables.team_game_logs(spark, root))


def season_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Every game date mapped to its season by the 1 October rule."""
    return ingest.season_calendar(tables.team_game_logs(spark, root))


def game_log_eras(spark: SparkSession, root: str) -> DataFrame:
    """Storage era of every game, by season and by calendar year."""
    return ingest.game_log_eras(tables.team_game_logs(spark, root))


def game_index(spark: SparkSession, root: str) -> DataFrame:
    """One (GAME_ID, GAME_DATE) per game."""
    return ingest.game_index(tables.team_game_logs(spark, root))


def expected_fetch_slices(spark: SparkSession, root: str, first_year: int = 1946) -> DataFrame:
    """Season x entity x season type slices that should exist, with staged row counts."""
    return ingest.expected_fetch_slices(
        tables.player_game_logs(spark, root), tables.team_game_logs(spark, root), first_year
    )


def pending_box_score_games(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Games still to fetch after a stop (missing documents and the running season)."""
    team_logs = tables.team_game_logs(spark, root)
    if as_of is None:
        as_of = team_logs.agg(F.max("GAME_DATE")).first()[0] or dt.date.min
    return ingest.pending_box_score_games(team_logs, tables.box_score_docs(spark, root), as_of)


def directory_ids_by_final_year(spark: SparkSession, root: str, to_year: str | None = None) -> DataFrame:
    """Directory person ids by final season, or those of one final season."""
    return ingest.directory_ids_by_final_year(tables.player_directory(spark, root), to_year)


def pending_season_documents(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Season documents of detail logs still to fetch as of a date (default: the latest game date)."""
    as_of = as_of or tables.player_game_logs(spark, root).agg(F.max("GAME_DATE")).first()[0] or dt.date.min
    return ingest.pending_season_documents(tables.player_detail_logs(spark, root), as_of)
