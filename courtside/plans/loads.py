"""End-to-end loads: directory snapshot, game-log backfill and daily loads, box-score sync.

Each load validates before it writes, writes with overwrite semantics (a
rerun over the same input leaves the same table) and returns the loaded table
read back. Tables live under ``tables_root(spark, root)`` unless a location is
given.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside import schemas
from courtside.functions.latest import current_player_rows, current_team_rows, latest_per_key
from courtside.functions.seasons import era_by_season
from courtside.operators import box_scores as bx
from courtside.operators import ingest, quality
from courtside.session import tables_root
from courtside.sources import sinks, tables

PLAYER_GAMES_TABLE = "player_games"
TEAM_GAMES_TABLE = "team_games"
PLAYERS_TABLE = "players"
PLAYER_BOX_TABLE = "player_box_scores"
TEAM_BOX_TABLE = "team_box_scores"


def _location(spark: SparkSession, root: str, table: str, location: str | None) -> str:
    return location or f"{tables_root(spark, root)}/{table}"


def _with_era(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("era", T.StringType(), True)])


@dataclass
class DirectoryLoad:
    table: DataFrame
    duplicates: DataFrame


def load_player_directory_table(spark: SparkSession, root: str, location: str | None = None) -> DirectoryLoad:
    """Replace the player directory table with the landed snapshot, as it is.

    Every row must carry PERSON_ID and fit the 16-column schema, else nothing is
    written. Repeated rows are kept; ids on several rows are reported.
    """
    path = _location(spark, root, PLAYERS_TABLE, location)
    snapshot = tables.player_directory(spark, root)
    typed, violations = sinks.conform(snapshot, schemas.PLAYER_DIRECTORY, schemas.DIRECTORY_REQUIRED)
    sinks.require_valid(violations, "player directory")
    sinks.replace_table(typed, path)
    table = sinks.read_partitioned(spark, path, schemas.PLAYER_DIRECTORY)
    return DirectoryLoad(table, quality.duplicate_keys(table, ["PERSON_ID"]))


def load_player_directory(spark: SparkSession, root: str) -> DataFrame:
    """Load the player directory snapshot and return the loaded table."""
    return load_player_directory_table(spark, root).table


def game_log_rows(staged: DataFrame, schema: T.StructType, key_rows) -> tuple[DataFrame, DataFrame]:
    """The current rows as their table holds them, and what in the staged ones doesn't fit it."""
    # All staged rows must fit, also those that a later fetch replaces.
    _, violations = sinks.conform(staged.drop("_FETCHED_AT"), schema, schemas.GAME_LOG_REQUIRED)
    typed, _ = sinks.conform(key_rows(staged).drop("_FETCHED_AT"), schema, schemas.GAME_LOG_REQUIRED)
    return typed.withColumn("era", era_by_season("SEASON_ID")), violations


def _backfill(spark: SparkSession, staged: DataFrame, schema: T.StructType, key_rows, path: str, keys) -> DataFrame:
    rows, violations = game_log_rows(staged, schema, key_rows)
    sinks.require_valid(violations, "game-log backfill")
    sinks.replace_table(rows, path, "GAME_DATE", keys)
    return sinks.read_partitioned(spark, path, _with_era(schema))


def backfill_player_game_logs(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Load every season of staged player logs into the day-partitioned table (idempotent)."""
    path = _location(spark, root, PLAYER_GAMES_TABLE, location)
    return _backfill(
        spark, tables.player_game_logs(spark, root), schemas.PLAYER_GAMES, current_player_rows, path, ["GAME_ID", "PLAYER_ID"]
    )


def backfill_team_game_logs(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Load every season of staged team logs into the day-partitioned table (idempotent)."""
    path = _location(spark, root, TEAM_GAMES_TABLE, location)
    return _backfill(
        spark, tables.team_game_logs(spark, root), schemas.TEAM_GAMES, current_team_rows, path, ["GAME_ID", "TEAM_ID"]
    )


def _latest_date(df: DataFrame) -> dt.date | None:
    return df.agg(F.max("GAME_DATE")).first()[0]


def _daily(
    spark: SparkSession, staged: DataFrame, schema: T.StructType, keys: tuple[str, ...], path: str, day: dt.date | None
) -> DataFrame:
    day = day or _latest_date(staged)
    if day is None:  # nothing staged, nothing to replace
        return sinks.read_partitioned_or_empty(spark, path, _with_era(schema)).limit(0)
    # Only keys with a record on the day can have their current row on it, so the
    # dedup runs over those keys' records instead of the whole staging table.
    day_keys = staged.where(F.col("GAME_DATE") == F.lit(day)).select(*keys).distinct()
    cond = [staged[k].eqNullSafe(day_keys[k]) for k in keys]
    candidates = staged.join(day_keys, cond, "left_semi")
    current = latest_per_key(candidates, keys).where(F.col("GAME_DATE") == F.lit(day))
    typed, violations = sinks.conform(current.drop("_FETCHED_AT"), schema, schemas.GAME_LOG_REQUIRED)
    sinks.require_valid(violations, f"daily load of {day}")
    rows = typed.withColumn("era", era_by_season("SEASON_ID"))
    sinks.replace_date(spark, rows, path, "GAME_DATE", day)
    return sinks.read_partitioned(spark, path, _with_era(schema)).where(F.col("GAME_DATE") == F.lit(day))


def daily_player_log_load(spark: SparkSession, root: str, day: dt.date | None = None, location: str | None = None) -> DataFrame:
    """Replace one date (default: the latest) of the player game-log table; returns that date's rows."""
    path = _location(spark, root, PLAYER_GAMES_TABLE, location)
    return _daily(spark, tables.player_game_logs(spark, root), schemas.PLAYER_GAMES, ("GAME_ID", "PLAYER_ID"), path, day)


def daily_team_log_load(spark: SparkSession, root: str, day: dt.date | None = None, location: str | None = None) -> DataFrame:
    """Replace one date (default: the latest) of the team game-log table; returns that date's rows."""
    path = _location(spark, root, TEAM_GAMES_TABLE, location)
    return _daily(spark, tables.team_game_logs(spark, root), schemas.TEAM_GAMES, ("GAME_ID", "TEAM_ID"), path, day)


@dataclass
class BoxScoreSync:
    table: DataFrame
    missing_games: DataFrame
    quarantined: DataFrame
    plan: DataFrame
    written_dates: list


def _box_schema(result_set: str) -> T.StructType:
    record, _ = schemas.BOX_RESULT_SETS[result_set]
    return T.StructType(
        [*record.fields, T.StructField("_GAME_DATE", T.DateType(), True), T.StructField("era", T.StringType(), True)]
    )


def sync_box_scores(
    spark: SparkSession, root: str, result_set: str, location: str | None = None, require_complete: bool = False
) -> BoxScoreSync:
    """Bring a box-score table in line with the landed documents.

    Games without a document are reported (earliest first) and not loaded;
    with ``require_complete`` the first such game stops the load before
    anything is written. Dates with an invalid chosen document are quarantined
    and have no rows in the table; of the others, only dates whose staged and loaded counts differ are rewritten. Both
    reports are stored beside the table, as ``<table>_missing_games`` and
    ``<table>_quarantined``. Only the list of changed dates reaches the driver.
    """
    table = PLAYER_BOX_TABLE if result_set == "PlayerStats" else TEAM_BOX_TABLE
    id_col = schemas.BOX_RESULT_SETS[result_set][1][1]
    path = _location(spark, root, table, location)
    schema = _box_schema(result_set)
    docs = tables.box_score_docs(spark, root)
    team_logs = tables.team_game_logs(spark, root)

    games = ingest.game_index(team_logs, "1996-10-01")
    missing = games.join(docs.select(F.col("game_id").alias("GAME_ID")).distinct(), "GAME_ID", "left_anti").orderBy(
        "GAME_DATE", "GAME_ID"
    )
    first = missing.first() if require_complete else None
    if first:
        raise sinks.LoadRejected(f"{table}: no document of game {first.GAME_ID} on {first.GAME_DATE}, nothing written", [first])
    records, quarantined = bx.staged_records(bx.checked_documents(docs, team_logs, result_set))
    missing.write.mode("overwrite").parquet(f"{path}_missing_games")
    quarantined.write.mode("overwrite").parquet(f"{path}_quarantined")
    staged = records.groupBy(F.col("_GAME_DATE").alias("GAME_DATE")).agg(F.count(F.lit(1)).alias("staged"))
    existing = sinks.read_partitioned_or_empty(spark, path, schema)
    loaded = existing.groupBy(F.col("_GAME_DATE").alias("GAME_DATE")).agg(F.count(F.lit(1)).alias("loaded_rows"))
    dates = staged.select("GAME_DATE")
    plan = bx.sync_plan(dates, staged, loaded)
    changed = [r.GAME_DATE for r in plan.where(F.col("action") != "skip").select("GAME_DATE").collect()]
    rejected = quarantined.select("GAME_DATE").distinct().join(loaded, "GAME_DATE", "left_semi").collect()
    if rejected:  # rows of an older document would stand for the invalid one
        sinks.delete_dates(spark, path, schema, "_GAME_DATE", [r.GAME_DATE for r in rejected])
    if changed:
        todo = spark.createDataFrame([(d,) for d in changed], "_GAME_DATE date")
        rows = records.join(F.broadcast(todo), "_GAME_DATE", "left_semi").select(*schema.names)
        sinks.replace_dates(rows, path, "_GAME_DATE", ["GAME_ID", id_col])
    out = sinks.read_partitioned_or_empty(spark, path, schema)
    return BoxScoreSync(out, missing, quarantined, plan, changed)


def sync_player_box_scores(spark: SparkSession, root: str) -> DataFrame:
    """Sync the player box-score table with the landed documents; returns the table."""
    return sync_box_scores(spark, root, "PlayerStats").table


def sync_team_box_scores(spark: SparkSession, root: str) -> DataFrame:
    """Sync the team box-score table with the landed documents; returns the table."""
    return sync_box_scores(spark, root, "TeamStats").table


# Expected results as DuckDB SQL: the loaded game-log tables.

_LOG_ERA_SQL = "CASE WHEN TRY_CAST(substr(SEASON_ID, 2) AS BIGINT) < 2000 THEN 'B2000' ELSE 'A2000' END AS era"

BACKFILL_PLAYER_GAME_LOGS_SQL = f"""
SELECT * EXCLUDE (_FETCHED_AT), {_LOG_ERA_SQL} FROM player_game_logs
QUALIFY row_number() OVER (PARTITION BY GAME_ID, PLAYER_ID ORDER BY _FETCHED_AT DESC) = 1
"""

BACKFILL_TEAM_GAME_LOGS_SQL = f"""
SELECT * EXCLUDE (_FETCHED_AT), {_LOG_ERA_SQL} FROM team_game_logs
QUALIFY row_number() OVER (PARTITION BY GAME_ID, TEAM_ID ORDER BY _FETCHED_AT DESC) = 1
"""

DAILY_PLAYER_LOG_LOAD_SQL = (
    f"SELECT * FROM ({BACKFILL_PLAYER_GAME_LOGS_SQL}) "
    "WHERE GAME_DATE = (SELECT max(GAME_DATE) FROM player_game_logs)"
)

DAILY_TEAM_LOG_LOAD_SQL = (
    f"SELECT * FROM ({BACKFILL_TEAM_GAME_LOGS_SQL}) "
    "WHERE GAME_DATE = (SELECT max(GAME_DATE) FROM team_game_logs)"
)

LOAD_PLAYER_DIRECTORY_SQL = "SELECT * FROM player_directory"


PLAYER_DETAILS_TABLE = "player_game_details"


@dataclass
class DetailRepair:
    table: DataFrame
    plan: DataFrame
    reloaded_dates: list
    held_back_dates: list


def staged_details(details: DataFrame) -> DataFrame:
    """Detail logs as their table holds them: repeated rows once, dated by the text before the clock time."""
    rows = (
        details.dropDuplicates(["GAME_ID", "PLAYER_ID"])
        .withColumn("_SEASON_TYPE", F.col("season_type"))
        .withColumn("_GAME_DATE", F.substring_index("GAME_DATE", "T", 1).try_cast("date"))
        .drop("season", "season_type")
    )
    return rows.withColumn("era", F.when(F.year("_GAME_DATE") < 2000, "B2000").otherwise("A2000"))


def _value_digests(rows: DataFrame, name: str) -> DataFrame:
    """Summed hashes of the rows of each date, whatever their order."""
    hashes = F.xxhash64(*[F.col(c) for c in sorted(rows.columns)]).cast("decimal(38,0)")
    return rows.groupBy(F.col("_GAME_DATE").alias("GAME_DATE")).agg(F.sum(hashes).alias(name))


def repair_player_details(
    spark: SparkSession, root: str, location: str | None = None, compare_values: bool = False
) -> DetailRepair:
    """Load staged detail logs and reload only the dates whose counts disagree.

    Per game date: nothing to do when the loaded rows equal the current
    game-log rows, or equal the staged rows; otherwise the date is reloaded
    from the staged rows. A date that would be reloaded with no staged rows at
    all is held back and reported instead of being emptied. With
    ``compare_values``, dates whose loaded rows hold other values than the
    staged ones are reloaded too, although their counts agree.
    """
    path = _location(spark, root, PLAYER_DETAILS_TABLE, location)
    details = tables.player_detail_logs(spark, root)
    staged_rows = staged_details(details)
    schema = staged_rows.schema
    expected = quality.rows_per_date(current_player_rows(tables.player_game_logs(spark, root))).withColumnRenamed(
        "rows", "expected"
    )
    staged = staged_rows.groupBy(F.col("_GAME_DATE").alias("GAME_DATE")).agg(F.count(F.lit(1)).alias("staged"))
    existing = sinks.read_partitioned_or_empty(spark, path, schema)
    loaded = existing.groupBy(F.col("_GAME_DATE").alias("GAME_DATE")).agg(F.count(F.lit(1)).alias("loaded"))
    plan = bx.detail_repair_plan(expected, staged, loaded)
    todo = plan.where(F.col("action") == "reload").select("GAME_DATE", "staged").collect()
    reload = [r.GAME_DATE for r in todo if r.staged > 0]
    held = [r.GAME_DATE for r in todo if r.staged == 0]
    if compare_values:
        both = _value_digests(staged_rows, "_staged").join(_value_digests(existing, "_loaded"), "GAME_DATE")
        reload = sorted({*reload, *(r.GAME_DATE for r in both.where("_staged <> _loaded").select("GAME_DATE").collect())})
    if reload:
        dates = spark.createDataFrame([(d,) for d in reload], "_GAME_DATE date")
        rows = staged_rows.join(F.broadcast(dates), "_GAME_DATE", "left_semi").select(*schema.names)
        sinks.replace_dates(rows, path, "_GAME_DATE", ["GAME_ID", "PLAYER_ID"])
    return DetailRepair(sinks.read_partitioned_or_empty(spark, path, schema), plan, reload, held)


def repair_player_details_table(spark: SparkSession, root: str) -> DataFrame:
    """Repair the detail-log table from the staged detail logs; returns the table."""
    return repair_player_details(spark, root).table
