"""Streaming jobs. Each runs to the end of the available input and returns its result table.

Every job keeps its progress in a checkpoint folder under the session's
checkpoint directory and its output under the tables folder of the landing
root, so a stopped job restarted on the same input resumes where it stopped,
without losing or repeating records. Results never depend on arrival order:
state is "latest", "first" or a count, all order-free.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.functions.latest import CURRENT_PLAYER_ROWS_SQL, FETCHED_AT, PLAYER_KEY
from courtside.session import checkpoint_root, qualified, tables_root
from courtside.sources import tables
from courtside.sources.payloads import json_value
from courtside.streaming.sources import stream_table
from courtside.streaming.upsert import KeyedUpsertSink, read_upserted

DAY_MICROS = 86_400_000_000


def _paths(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    """(checkpoint folder, output table) of one streaming job.

    The checkpoint is keyed by the landing root and by the output table's
    location, so progress is only ever resumed against the table it was
    written into.
    """
    target = f"{tables_root(spark, root)}/stream_tables/{name}"
    digest = hashlib.sha1(f"{qualified(spark, root)}|{target}".encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/streams/{digest}/{name}", target


def _schema_of(spark: SparkSession, root: str, name: str) -> T.StructType:
    return tables.read_table(spark, root, name).schema


def _run(query_df: DataFrame, sink, checkpoint: str, output_mode: str = "update") -> None:
    q = (
        query_df.writeStream.outputMode(output_mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def _delay_micros(ts: str, date: str) -> F.Column:
    # Microseconds from 00:00 UTC of the game date to the fetch, independent of the session time zone.
    return F.unix_micros(F.col(ts)) - F.unix_date(F.col(date)).cast("bigint") * DAY_MICROS


def player_log_upsert(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert the staged player logs into the current game-log table (latest fetch per key wins)."""
    schema = _schema_of(spark, root, tables.PLAYER_GAME_LOGS)
    checkpoint, target = _paths(spark, root, "player_log_upsert")
    stream = stream_table(spark, root, tables.PLAYER_GAME_LOGS, schema, max_files_per_trigger)
    # The table itself holds the latest record per key, so the stream keeps no state.
    _run(stream, KeyedUpsertSink(target, PLAYER_KEY, FETCHED_AT), checkpoint, "append")
    return read_upserted(spark, target, schema)


def daily_scoring(spark: SparkSession, root: str, max_files_per_trigger: int | None = None, late_days: int = 30) -> DataFrame:
    """Daily scoring totals of on-time records (latest per key) and the late records dropped per date."""
    schema = _schema_of(spark, root, tables.PLAYER_GAME_LOGS)
    cp_keys, kept_path = _paths(spark, root, "daily_scoring_keys")
    cp_late, late_path = _paths(spark, root, "daily_scoring_late")
    stream = stream_table(spark, root, tables.PLAYER_GAME_LOGS, schema, max_files_per_trigger)
    late = _delay_micros(FETCHED_AT, "GAME_DATE") > late_days * DAY_MICROS
    kept = stream.where(~late).select(*PLAYER_KEY, "GAME_DATE", "PTS", FETCHED_AT)
    _run(kept, KeyedUpsertSink(kept_path, PLAYER_KEY, FETCHED_AT), cp_keys, "append")
    dropped = stream.where(late).groupBy("GAME_DATE").agg(F.count(F.lit(1)).alias("late_dropped"))
    _run(dropped, KeyedUpsertSink(late_path, ["GAME_DATE"], buckets=8), cp_late)

    kept_rows = read_upserted(
        spark, kept_path, T.StructType([schema["GAME_ID"], schema["PLAYER_ID"], schema["GAME_DATE"], schema["PTS"]])
    )
    per_date = kept_rows.groupBy("GAME_DATE").agg(
        F.count(F.lit(1)).alias("players"), F.sum(F.coalesce("PTS", F.lit(0))).alias("points")
    )
    late_rows = read_upserted(
        spark, late_path, T.StructType([schema["GAME_DATE"], T.StructField("late_dropped", T.LongType())])
    )
    out = per_date.join(late_rows, "GAME_DATE", "full_outer")
    return out.select(
        "GAME_DATE",
        F.coalesce("players", F.lit(0)).cast("bigint").alias("players"),
        F.coalesce("points", F.lit(0)).cast("bigint").alias("points"),
        F.coalesce("late_dropped", F.lit(0)).cast("bigint").alias("late_dropped"),
    )


def late_record_report(spark: SparkSession, root: str, max_files_per_trigger: int | None = None, late_days: int = 3) -> DataFrame:
    """Per table and season: records, records over ``late_days`` late, and the worst delay in hours."""
    cp, target = _paths(spark, root, "late_record_report")
    parts = []
    for name in (tables.PLAYER_GAME_LOGS, tables.TEAM_GAME_LOGS):
        s = stream_table(spark, root, name, _schema_of(spark, root, name), max_files_per_trigger)
        parts.append(
            s.select(
                F.lit(name).alias("table_name"), "SEASON_ID", _delay_micros(FETCHED_AT, "GAME_DATE").alias("_delay")
            )
        )
    both = parts[0].unionByName(parts[1])
    agg = both.groupBy("table_name", "SEASON_ID").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("_delay") > late_days * DAY_MICROS).alias("late"),
        F.max("_delay").alias("_max_delay"),
    )
    _run(agg, KeyedUpsertSink(target, ["table_name", "SEASON_ID"], buckets=8), cp)
    out = read_upserted(
        spark,
        target,
        T.StructType(
            [
                T.StructField("table_name", T.StringType()),
                T.StructField("SEASON_ID", T.StringType()),
                T.StructField("records", T.LongType()),
                T.StructField("late", T.LongType()),
                T.StructField("_max_delay", T.LongType()),
            ]
        ),
    )
    return out.select(
        "table_name",
        "SEASON_ID",
        "records",
        "late",
        F.floor(F.col("_max_delay") / (DAY_MICROS // 24)).cast("bigint").alias("max_delay_hours"),
    )


def box_score_latest(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Latest landed document per game, how often the game was fetched, and whether it is JSON."""
    schema = _schema_of(spark, root, tables.BOX_SCORE_DOCS)
    cp, target = _paths(spark, root, "box_score_latest")
    s = stream_table(spark, root, tables.BOX_SCORE_DOCS, schema, max_files_per_trigger)
    agg = s.groupBy("game_id").agg(
        F.max_by(
            F.struct("game_date", "fetched_at", (F.size(json_value()) > 0).alias("valid_json")),
            F.col("fetched_at"),
        ).alias("_l"),
        F.count(F.lit(1)).alias("fetches"),
    )
    flat = agg.select("game_id", "_l.game_date", "_l.fetched_at", "fetches", "_l.valid_json")
    _run(flat, KeyedUpsertSink(target, ["game_id"]), cp)
    out_schema = T.StructType(
        [
            T.StructField("game_id", T.StringType()),
            T.StructField("game_date", T.StringType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("fetches", T.LongType()),
            T.StructField("valid_json", T.BooleanType()),
        ]
    )
    return read_upserted(spark, target, out_schema)


def triple_double_alerts(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One alert per player game: its first fetched record showing a triple-double."""
    schema = _schema_of(spark, root, tables.PLAYER_GAME_LOGS)
    cp, target = _paths(spark, root, "triple_double_alerts")
    s = stream_table(spark, root, tables.PLAYER_GAME_LOGS, schema, max_files_per_trigger)
    hits = s.where((F.col("PTS") >= 10) & (F.col("REB") >= 10) & (F.col("AST") >= 10))
    # Earliest fetch first; among records fetched together the largest PTS, then REB, then AST.
    rank = F.struct(F.col(FETCHED_AT), -F.col("PTS"), -F.col("REB"), -F.col("AST"))
    agg = hits.groupBy(*PLAYER_KEY).agg(
        F.min_by(F.struct("PLAYER_NAME", F.col(FETCHED_AT).alias("first_alert_at"), "PTS", "REB", "AST"), rank).alias("_a")
    )
    flat = agg.select(*PLAYER_KEY, "_a.PLAYER_NAME", "_a.first_alert_at", "_a.PTS", "_a.REB", "_a.AST")
    _run(flat, KeyedUpsertSink(target, PLAYER_KEY), cp)
    out_schema = T.StructType(
        [
            schema["GAME_ID"],
            schema["PLAYER_ID"],
            schema["PLAYER_NAME"],
            T.StructField("first_alert_at", T.TimestampType()),
            schema["PTS"],
            schema["REB"],
            schema["AST"],
        ]
    )
    return read_upserted(spark, target, out_schema)


# Registered jobs of (spark, root).


def stream_player_log_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Stream the staged player logs into the current game-log table."""
    return player_log_upsert(spark, root)


def stream_daily_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Streaming daily scoring totals with a thirty-day lateness limit."""
    return daily_scoring(spark, root)


def stream_late_record_report(spark: SparkSession, root: str) -> DataFrame:
    """Streaming report of records more than three days late, per season."""
    return late_record_report(spark, root)


def stream_box_score_latest(spark: SparkSession, root: str) -> DataFrame:
    """Streaming latest landed document per game."""
    return box_score_latest(spark, root)


def stream_triple_double_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Streaming first triple-double alert per player game."""
    return triple_double_alerts(spark, root)


# Expected results as DuckDB SQL: the final results over the whole landed tables.

_DELAY_SQL = "(epoch(_FETCHED_AT) - epoch(CAST(GAME_DATE AS TIMESTAMP)))"

STREAM_PLAYER_LOG_UPSERT_SQL = CURRENT_PLAYER_ROWS_SQL

STREAM_DAILY_SCORING_SQL = f"""
WITH k AS (SELECT * FROM player_game_logs WHERE {_DELAY_SQL} <= 30 * 86400
           QUALIFY row_number() OVER (PARTITION BY GAME_ID, PLAYER_ID ORDER BY _FETCHED_AT DESC) = 1),
p AS (SELECT GAME_DATE, count(*) AS players, sum(coalesce(PTS, 0)) AS points FROM k GROUP BY GAME_DATE),
l AS (SELECT GAME_DATE, count(*) AS late_dropped FROM player_game_logs WHERE {_DELAY_SQL} > 30 * 86400
      GROUP BY GAME_DATE)
SELECT coalesce(p.GAME_DATE, l.GAME_DATE) AS GAME_DATE, CAST(coalesce(players, 0) AS BIGINT) AS players,
       CAST(coalesce(points, 0) AS BIGINT) AS points, CAST(coalesce(late_dropped, 0) AS BIGINT) AS late_dropped
FROM p FULL OUTER JOIN l ON p.GAME_DATE = l.GAME_DATE
"""

STREAM_LATE_RECORD_REPORT_SQL = f"""
SELECT table_name, SEASON_ID, CAST(count(*) AS BIGINT) AS records,
       CAST(count(CASE WHEN d > 3 * 86400 THEN 1 END) AS BIGINT) AS late,
       CAST(floor(max(d) / 3600) AS BIGINT) AS max_delay_hours
FROM (SELECT 'player_game_logs' AS table_name, SEASON_ID, {_DELAY_SQL} AS d FROM player_game_logs UNION ALL
      SELECT 'team_game_logs', SEASON_ID, {_DELAY_SQL} FROM team_game_logs)
GROUP BY table_name, SEASON_ID
"""

STREAM_BOX_SCORE_LATEST_SQL = """
SELECT game_id, arg_max(game_date, fetched_at) AS game_date, max(fetched_at) AS fetched_at,
       CAST(count(*) AS BIGINT) AS fetches, arg_max(json_valid(body), fetched_at) AS valid_json
FROM box_score_docs GROUP BY game_id
"""

STREAM_TRIPLE_DOUBLE_ALERTS_SQL = """
SELECT GAME_ID, PLAYER_ID, PLAYER_NAME, _FETCHED_AT AS first_alert_at, PTS, REB, AST
FROM player_game_logs WHERE PTS >= 10 AND REB >= 10 AND AST >= 10
QUALIFY row_number() OVER (PARTITION BY GAME_ID, PLAYER_ID ORDER BY _FETCHED_AT, PTS DESC, REB DESC, AST DESC) = 1
"""

__all__ = [
    "stream_box_score_latest",
    "stream_daily_scoring",
    "stream_late_record_report",
    "stream_player_log_upsert",
    "stream_triple_double_alerts",
]
