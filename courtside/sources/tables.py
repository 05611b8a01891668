"""Read the landed tables of a landing root (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PLAYER_GAME_LOGS = "player_game_logs"
TEAM_GAME_LOGS = "team_game_logs"
PLAYER_DETAIL_LOGS = "player_detail_logs"
BOX_SCORE_DOCS = "box_score_docs"
PLAYER_DIRECTORY = "player_directory"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one landed table; filters and projections reach the Parquet reader."""
    return spark.read.parquet(table_path(root, name))


def player_game_logs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PLAYER_GAME_LOGS)


def team_game_logs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TEAM_GAME_LOGS)


def player_detail_logs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PLAYER_DETAIL_LOGS)


def box_score_docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, BOX_SCORE_DOCS)


def player_directory(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PLAYER_DIRECTORY)
