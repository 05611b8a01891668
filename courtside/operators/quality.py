"""Reconciliation counts and data-quality tests.

Every check is a DataFrame of violations (empty when it passes) or of counts,
so it can gate a load, be written as a report, or be asserted in a test.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.latest import CURRENT_PLAYER_ROWS_SQL, CURRENT_TEAM_ROWS_SQL
from courtside.functions.seasons import BOX_SCORE_START, season_id_year
from courtside.operators.ingest import game_index


def rows_per_date(df: DataFrame, date_col: str = "GAME_DATE") -> DataFrame:
    """Row count per date -> date_col, rows."""
    return df.groupBy(date_col).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def detail_rows_per_season(details: DataFrame) -> DataFrame:
    """Distinct detail-log rows per SEASON_YEAR.

    Detail rows equal in (GAME_ID, PLAYER_ID) are copies, so distinct rows are
    counted on that key instead of shuffling all 73 columns.
    """
    keys = details.select("SEASON_YEAR", "GAME_ID", "PLAYER_ID").distinct()
    return keys.groupBy("SEASON_YEAR").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def key_tests(df: DataFrame, column: str) -> DataFrame:
    """Two rows on a key column: how many values repeat ('unique') and how many rows have none ('not_null')."""
    values = df.groupBy(F.col(column).alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
    missing = F.col("_value").isNull()
    counts = values.agg(
        F.count_if(~missing & (F.col("_rows") > 1)).alias("unique"),
        F.coalesce(F.sum(F.when(missing, F.col("_rows"))), F.lit(0)).cast("bigint").alias("not_null"),
    )
    tests = counts.select(F.expr("stack(2, 'unique', `unique`, 'not_null', not_null) AS (test, failures)"))
    return tests.select(F.lit(column).alias("column_name"), "test", "failures", (F.col("failures") == 0).alias("passed"))


def duplicate_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Non-NULL key values occurring on more than one row -> cols, count."""
    return (
        df.dropna(subset=list(cols))
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).cast("bigint").alias("count"))
        .where(F.col("count") > 1)
    )


def null_counts(tables: Mapping[str, DataFrame], required: Mapping[str, Sequence[str]]) -> DataFrame:
    """Rows with a NULL in each required column -> table_name, column_name, null_rows.

    One scan per table computes all its counts; columns without NULLs report 0.
    """
    parts = []
    for name, df in tables.items():
        cols = list(required[name])
        counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in cols])
        long = counts.unpivot([], cols, "column_name", "null_rows")
        parts.append(long.select(F.lit(name).alias("table_name"), "column_name", "null_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def team_player_points_mismatch(team_rows: DataFrame, player_rows: DataFrame) -> DataFrame:
    """Team game rows whose PTS differ from the sum of their players' PTS."""
    players = player_rows.groupBy("GAME_ID", "TEAM_ID").agg(
        F.sum(F.coalesce(F.col("PTS"), F.lit(0))).alias("_player_pts")
    ).withColumnsRenamed({"GAME_ID": "_gid", "TEAM_ID": "_tid"})
    teams = team_rows.select("GAME_ID", "TEAM_ID", F.col("PTS").alias("team_pts"))
    joined = teams.join(
        players, (teams["GAME_ID"] == players["_gid"]) & (teams["TEAM_ID"] == players["_tid"]), "left"
    )
    player_pts = F.coalesce(F.col("_player_pts"), F.lit(0)).cast("bigint")
    return joined.where(F.col("team_pts").isNull() | (F.col("team_pts") != player_pts)).select(
        "GAME_ID",
        "TEAM_ID",
        "team_pts",
        player_pts.alias("player_pts"),
        (F.col("team_pts") - player_pts).cast("bigint").alias("diff"),
    )


def players_missing_from_directory(player_logs: DataFrame, directory: DataFrame) -> DataFrame:
    """Players of the game logs with no directory row (aggregated before the anti join)."""
    players = (
        player_logs.where(F.col("PLAYER_ID").isNotNull())
        .groupBy("PLAYER_ID")
        .agg(
            F.max("PLAYER_NAME").alias("name"),
            F.count_distinct("GAME_ID").cast("bigint").alias("games"),
            F.min("GAME_DATE").alias("first_date"),
            F.max("GAME_DATE").alias("last_date"),
        )
    )
    ids = directory.select(F.col("PERSON_ID").alias("_pid")).where(F.col("_pid").isNotNull()).distinct()
    return players.join(ids, players["PLAYER_ID"] == ids["_pid"], "left_anti")


def namesake_report(player_logs: DataFrame) -> DataFrame:
    """Names (exact text) used by two or more distinct player ids, with their row counts."""
    named = player_logs.where(F.col("PLAYER_NAME").isNotNull())
    return (
        named.groupBy("PLAYER_NAME")
        .agg(
            F.count_distinct("PLAYER_ID").cast("bigint").alias("ids"),
            F.count(F.lit(1)).cast("bigint").alias("rows"),
        )
        .where(F.col("ids") >= 2)
    )


def directory_year_mismatch(directory: DataFrame, player_logs: DataFrame) -> DataFrame:
    """Directory people whose first/last year disagree with the seasons of their game-log rows."""
    people = directory.dropDuplicates(["PERSON_ID"]).select("PERSON_ID", "FROM_YEAR", "TO_YEAR")
    years = player_logs.groupBy("PLAYER_ID").agg(
        F.min(season_id_year("SEASON_ID")).alias("log_first"),
        F.max(season_id_year("SEASON_ID")).alias("log_last"),
    )
    joined = people.join(years, people["PERSON_ID"] == years["PLAYER_ID"], "inner")
    from_y = F.trim(F.col("FROM_YEAR")).try_cast("bigint")
    to_y = F.trim(F.col("TO_YEAR")).try_cast("bigint")
    differs = ~from_y.eqNullSafe(F.col("log_first")) | ~to_y.eqNullSafe(F.col("log_last"))
    return joined.where(differs).select(
        "PERSON_ID",
        F.col("FROM_YEAR").alias("from_year"),
        F.col("TO_YEAR").alias("to_year"),
        "log_first",
        "log_last",
    )


def box_score_completeness(team_logs: DataFrame, docs: DataFrame, since: str = BOX_SCORE_START) -> DataFrame:
    """One row: whether every indexed game since ``since`` has a landed document, and the earliest gap."""
    games = game_index(team_logs, since)
    landed = docs.select(F.col("game_id").alias("_gid")).distinct()
    missing = games.join(landed, games["GAME_ID"] == landed["_gid"], "left_anti")
    first = F.min(F.struct("GAME_DATE", "GAME_ID"))
    return missing.agg(
        (F.count(F.lit(1)) == 0).alias("passed"),
        F.count(F.lit(1)).cast("bigint").alias("missing_games"),
        first.GAME_ID.alias("first_game_id"),
        first.GAME_DATE.alias("first_game_date"),
    )


COMPARED_FIELDS = (
    "PTS", "REB", "OREB", "DREB", "AST", "STL", "BLK", "TOV", "PF", "FGM", "FGA", "FG3M", "FG3A", "FTM", "FTA", "PLUS_MINUS",
)


def detail_value_mismatches(player_rows: DataFrame, details: DataFrame) -> DataFrame:
    """Every field in which a detail-log row disagrees with the current game-log row of the same player and game.

    ``hidden`` marks those of dates on which both hold the same number of rows,
    so that a comparison of counts finds nothing to repair.
    """
    details = details.dropDuplicates(["GAME_ID", "PLAYER_ID"])
    day = F.substring_index("GAME_DATE", "T", 1).try_cast("date").alias("GAME_DATE")
    logged = rows_per_date(player_rows).withColumnRenamed("rows", "_logged")
    dates = logged.join(details.groupBy(day).agg(F.count(F.lit(1)).alias("_detailed")), "GAME_DATE")
    dates = dates.select("GAME_DATE", (F.col("_logged") == F.col("_detailed")).alias("hidden"))

    def values(name: str) -> F.Column:
        return F.struct(*[F.col(c).cast("bigint").alias(c) for c in COMPARED_FIELDS]).alias(name)

    both = player_rows.select("GAME_DATE", "GAME_ID", "PLAYER_ID", values("_log")).join(
        details.select("GAME_ID", "PLAYER_ID", values("_detail")), ["GAME_ID", "PLAYER_ID"]
    )
    pairs = F.array(*[F.struct(F.lit(c).alias("field"), F.col(f"_log.{c}").alias("log_value"), F.col(f"_detail.{c}").alias("detail_value")) for c in COMPARED_FIELDS])
    differing = both.where(~F.col("_log").eqNullSafe(F.col("_detail"))).select("GAME_DATE", "GAME_ID", "PLAYER_ID", F.inline(pairs))
    found = differing.where(~F.col("log_value").eqNullSafe(F.col("detail_value"))).join(dates, "GAME_DATE", "left")
    return found.select(
        "GAME_DATE", "GAME_ID", "PLAYER_ID", "field", "log_value", "detail_value", F.coalesce("hidden", F.lit(False)).alias("hidden")
    )


# Expected results as DuckDB SQL over the landed tables.

PLAYER_ROWS_PER_DATE_SQL = f"""
WITH cur AS ({CURRENT_PLAYER_ROWS_SQL})
SELECT GAME_DATE, CAST(count(*) AS BIGINT) AS rows FROM cur GROUP BY GAME_DATE
"""

DETAIL_ROWS_PER_SEASON_SQL = """
SELECT SEASON_YEAR, CAST(count(*) AS BIGINT) AS rows FROM (SELECT DISTINCT * FROM player_detail_logs)
GROUP BY SEASON_YEAR
"""

DIRECTORY_DUPLICATE_IDS_SQL = """
SELECT PERSON_ID, CAST(count(*) AS BIGINT) AS count FROM player_directory
WHERE PERSON_ID IS NOT NULL GROUP BY PERSON_ID HAVING count(*) > 1
"""

REQUIRED_FIELD_NULLS_SQL = """
SELECT 'player_game_logs' AS table_name, c AS column_name, CAST(n AS BIGINT) AS null_rows FROM (
  SELECT 'GAME_DATE' AS c, count(*) FILTER (WHERE GAME_DATE IS NULL) AS n FROM player_game_logs UNION ALL
  SELECT 'GAME_ID', count(*) FILTER (WHERE GAME_ID IS NULL) FROM player_game_logs UNION ALL
  SELECT '_SEASON_TYPE', count(*) FILTER (WHERE _SEASON_TYPE IS NULL) FROM player_game_logs)
UNION ALL
SELECT 'team_game_logs', c, CAST(n AS BIGINT) FROM (
  SELECT 'GAME_DATE' AS c, count(*) FILTER (WHERE GAME_DATE IS NULL) AS n FROM team_game_logs UNION ALL
  SELECT 'GAME_ID', count(*) FILTER (WHERE GAME_ID IS NULL) FROM team_game_logs UNION ALL
  SELECT '_SEASON_TYPE', count(*) FILTER (WHERE _SEASON_TYPE IS NULL) FROM team_game_logs)
"""

TEAM_PLAYER_POINTS_MISMATCH_SQL = f"""
WITH t AS ({CURRENT_TEAM_ROWS_SQL}), p AS ({CURRENT_PLAYER_ROWS_SQL}),
s AS (SELECT GAME_ID, TEAM_ID, sum(coalesce(PTS, 0)) AS pp FROM p GROUP BY GAME_ID, TEAM_ID)
SELECT t.GAME_ID, t.TEAM_ID, t.PTS AS team_pts, CAST(coalesce(s.pp, 0) AS BIGINT) AS player_pts,
       CAST(t.PTS - coalesce(s.pp, 0) AS BIGINT) AS diff
FROM t LEFT JOIN s ON t.GAME_ID = s.GAME_ID AND t.TEAM_ID = s.TEAM_ID
WHERE t.PTS IS NULL OR t.PTS <> coalesce(s.pp, 0)
"""

LOG_PLAYERS_MISSING_FROM_DIRECTORY_SQL = """
SELECT PLAYER_ID, max(PLAYER_NAME) AS name, CAST(count(DISTINCT GAME_ID) AS BIGINT) AS games,
       min(GAME_DATE) AS first_date, max(GAME_DATE) AS last_date
FROM player_game_logs
WHERE PLAYER_ID IS NOT NULL AND PLAYER_ID NOT IN (SELECT PERSON_ID FROM player_directory WHERE PERSON_ID IS NOT NULL)
GROUP BY PLAYER_ID
"""

NAMESAKE_REPORT_SQL = """
SELECT PLAYER_NAME, CAST(count(DISTINCT PLAYER_ID) AS BIGINT) AS ids, CAST(count(*) AS BIGINT) AS rows
FROM player_game_logs WHERE PLAYER_NAME IS NOT NULL GROUP BY PLAYER_NAME HAVING count(DISTINCT PLAYER_ID) >= 2
"""

DIRECTORY_YEAR_MISMATCH_SQL = """
WITH d AS (SELECT DISTINCT * FROM player_directory),
y AS (SELECT PLAYER_ID, min(TRY_CAST(substr(SEASON_ID, 2) AS BIGINT)) AS log_first,
             max(TRY_CAST(substr(SEASON_ID, 2) AS BIGINT)) AS log_last
      FROM player_game_logs GROUP BY PLAYER_ID)
SELECT d.PERSON_ID, d.FROM_YEAR AS from_year, d.TO_YEAR AS to_year, y.log_first, y.log_last
FROM d JOIN y ON d.PERSON_ID = y.PLAYER_ID
WHERE TRY_CAST(trim(d.FROM_YEAR) AS BIGINT) IS DISTINCT FROM y.log_first
   OR TRY_CAST(trim(d.TO_YEAR) AS BIGINT) IS DISTINCT FROM y.log_last
"""

BOX_SCORE_COMPLETENESS_CHECK_SQL = """
WITH g AS (SELECT DISTINCT GAME_ID, GAME_DATE FROM team_game_logs WHERE GAME_DATE >= DATE '1996-10-01'),
m AS (SELECT * FROM g WHERE GAME_ID NOT IN (SELECT game_id FROM box_score_docs))
SELECT count(*) = 0 AS passed, CAST(count(*) AS BIGINT) AS missing_games,
       (SELECT GAME_ID FROM m ORDER BY GAME_DATE, GAME_ID LIMIT 1) AS first_game_id,
       (SELECT GAME_DATE FROM m ORDER BY GAME_DATE, GAME_ID LIMIT 1) AS first_game_date
FROM m
"""

DETAIL_VALUE_MISMATCHES_SQL = f"""
WITH l AS ({CURRENT_PLAYER_ROWS_SQL}),
d AS (SELECT * REPLACE (TRY_CAST(split_part(GAME_DATE, 'T', 1) AS DATE) AS GAME_DATE) FROM player_detail_logs
      QUALIFY row_number() OVER (PARTITION BY GAME_ID, PLAYER_ID) = 1)
{" UNION ALL ".join(f"""
SELECT l.GAME_DATE, l.GAME_ID, l.PLAYER_ID, '{c}' AS field, l.{c}::BIGINT AS log_value, d.{c}::BIGINT AS detail_value,
  (SELECT count(*) FROM l x WHERE x.GAME_DATE = l.GAME_DATE) = (SELECT count(*) FROM d x WHERE x.GAME_DATE = l.GAME_DATE) AS hidden
FROM l JOIN d USING (GAME_ID, PLAYER_ID) WHERE l.{c} IS DISTINCT FROM d.{c}""" for c in COMPARED_FIELDS)}
"""
