"""Histories of all fetched game logs, superseded records included."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.latest import PLAYER_KEY, TEAM_KEY
from courtside.session import tables_root
from courtside.sources import tables
from courtside.sources.history import History


def append_fetch_history(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Append every fetched batch of both game logs to its history, each once; returns the ledger of batches."""
    base = location or f"{tables_root(spark, root)}/history"
    ledgers = []
    for name, staged, keys in (
        ("player_games", tables.player_game_logs(spark, root), PLAYER_KEY),
        ("team_games", tables.team_game_logs(spark, root), TEAM_KEY),
    ):
        history = History(spark, f"{base}/{name}", staged.schema, keys)
        history.append(staged)
        ledgers.append(history.batches().select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.union, ledgers)


# Expected ledger as DuckDB SQL.

def _ledger_sql(name: str, log: str, key: str) -> str:
    return f"""
SELECT '{name}' AS table_name, CAST(_FETCHED_AT AS DATE) AS fetch_date, sum(copies)::BIGINT AS received, count(*) AS appended,
  count(*) FILTER (WHERE earlier IS NOT NULL AND earlier <> v) AS corrections
FROM (
  SELECT *, lag(v) OVER (PARTITION BY GAME_ID, {key} ORDER BY _FETCHED_AT) AS earlier
  FROM (SELECT GAME_ID, {key}, _FETCHED_AT, count(*) AS copies, any_value(v) AS v
        FROM (SELECT *, hash(*COLUMNS(* EXCLUDE (_FETCHED_AT))) AS v FROM {log}) GROUP BY ALL))
GROUP BY ALL"""


APPEND_FETCH_HISTORY_SQL = f"""{_ledger_sql("player_games", "player_game_logs", "PLAYER_ID")}
UNION ALL{_ledger_sql("team_games", "team_game_logs", "TEAM_ID")}
"""
