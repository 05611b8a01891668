"""Latest record per key.

The staged logs hold exact repeats and later refetches of the same record. The
current row of a key is the one with the latest fetch time; rows that tie on
key and fetch time are copies, so any one of them will do.

The row is picked with ``row_number`` over a window partitioned by the whole
key. Hashing on the full key spreads a hot player or team over all
partitions, Catalyst prunes unused columns below the window, and the filter on
the row number plans as a window group limit that drops repeats before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PLAYER_KEY = ("GAME_ID", "PLAYER_ID")
TEAM_KEY = ("GAME_ID", "TEAM_ID")
FETCHED_AT = "_FETCHED_AT"


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str = FETCHED_AT) -> DataFrame:
    """One row per key (NULL is one key value): the row with the largest ``order_col``."""
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc_nulls_last())
    return df.withColumn("_latest_rn", F.row_number().over(w)).where("_latest_rn = 1").drop("_latest_rn")


def current_player_rows(player_logs: DataFrame) -> DataFrame:
    """Current player game-log rows: the latest fetch of each (GAME_ID, PLAYER_ID)."""
    return latest_per_key(player_logs, PLAYER_KEY)


def current_team_rows(team_logs: DataFrame) -> DataFrame:
    """Current team game-log rows: the latest fetch of each (GAME_ID, TEAM_ID)."""
    return latest_per_key(team_logs, TEAM_KEY)


# DuckDB SQL of the current rows, used by the expected-result SQL over the landed tables.
CURRENT_PLAYER_ROWS_SQL = (
    "SELECT * FROM player_game_logs "
    "QUALIFY row_number() OVER (PARTITION BY GAME_ID, PLAYER_ID ORDER BY _FETCHED_AT DESC) = 1"
)
CURRENT_TEAM_ROWS_SQL = (
    "SELECT * FROM team_game_logs "
    "QUALIFY row_number() OVER (PARTITION BY GAME_ID, TEAM_ID ORDER BY _FETCHED_AT DESC) = 1"
)
