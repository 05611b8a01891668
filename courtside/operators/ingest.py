"""Ingest planning: season decoding, calendars, eras, game index and fetch lists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions import seasons as S


def decode_season_ids(team_logs: DataFrame) -> DataFrame:
    """Every distinct season id -> phase, start year, label and the matching playoff id."""
    ids = team_logs.select("SEASON_ID").where(F.col("SEASON_ID").isNotNull()).distinct()
    return ids.select(
        "SEASON_ID",
        S.season_id_phase("SEASON_ID").alias("phase"),
        S.season_id_year("SEASON_ID").alias("start_year"),
        S.season_id_label("SEASON_ID").alias("season"),
        S.playoff_id("SEASON_ID").alias("playoff_id"),
    )


def season_calendar(team_logs: DataFrame) -> DataFrame:
    """Every distinct game date -> season start year and label by the 1 October rule."""
    dates = team_logs.select("GAME_DATE").where(F.col("GAME_DATE").isNotNull()).distinct()
    start = S.season_start_year("GAME_DATE")
    return dates.select("GAME_DATE", start.alias("start_year"), S.season_label(start).alias("season"))


def game_log_eras(team_logs: DataFrame) -> DataFrame:
    """Storage era of each game: by season start year and by calendar year."""
    games = team_logs.groupBy("GAME_ID").agg(F.max("GAME_DATE").alias("GAME_DATE"), F.max("SEASON_ID").alias("_sid"))
    year = S.season_id_year("_sid")
    return games.select(
        "GAME_ID",
        "GAME_DATE",
        year.alias("season_year"),
        S.era(year).alias("era_by_season"),
        S.era_by_calendar("GAME_DATE").alias("era_by_calendar"),
    )


def game_index(team_logs: DataFrame, since: str | None = None) -> DataFrame:
    """One (GAME_ID, GAME_DATE) per game, optionally from ``since`` on (the cutoff day is kept)."""
    games = team_logs.select("GAME_ID", "GAME_DATE")
    if since is not None:
        games = games.where(F.col("GAME_DATE") >= F.to_date(F.lit(since)))
    return games.distinct()


def expected_fetch_slices(player_logs: DataFrame, team_logs: DataFrame, first_year: int = S.FIRST_SEASON) -> DataFrame:
    """Every season x entity x season type that should have a game-log document, with staged rows.

    The last season is the one of the latest game date in either log. The grid
    is generated from one aggregated row, so nothing passes through the driver.
    """
    latest = (
        player_logs.select("GAME_DATE")
        .unionByName(team_logs.select("GAME_DATE"))
        .agg(F.max("GAME_DATE").alias("_d"))
    )
    slices = F.array(
        *[
            F.struct(F.lit(e).alias("entity"), F.lit(t).alias("season_type"))
            for e in ("P", "T")
            for t in S.SEASON_TYPES
        ]
    )
    grid = (
        latest.select(F.explode(F.sequence(F.lit(first_year).cast("bigint"), S.season_start_year("_d"))).alias("year"))
        .select("year", F.explode(slices).alias("_s"))
        .select("year", "_s.entity", "_s.season_type")
    )

    def staged(df: DataFrame, entity: str, id_col: str) -> DataFrame:
        keys = df.select(
            "GAME_ID", id_col, F.col("_SEASON_TYPE").alias("season_type"), S.season_id_year("SEASON_ID").alias("year")
        ).distinct()
        return keys.groupBy("year", "season_type").agg(F.count(F.lit(1)).alias("staged_rows")).withColumn(
            "entity", F.lit(entity)
        )

    counts = staged(player_logs, "P", "PLAYER_ID").unionByName(staged(team_logs, "T", "TEAM_ID"))
    out = grid.join(counts, ["year", "entity", "season_type"], "left")
    return out.select(
        S.season_label("year").alias("season"),
        "entity",
        "season_type",
        F.coalesce(F.col("staged_rows"), F.lit(0)).cast("bigint").alias("staged_rows"),
    )


def pending_box_score_games(team_logs: DataFrame, docs: DataFrame, as_of: dt.date) -> DataFrame:
    """Games still to fetch: those with no landed document, plus the running season's games."""
    games = game_index(team_logs, S.BOX_SCORE_START).where(F.col("GAME_DATE") <= F.lit(as_of))
    landed = docs.select(F.col("game_id").alias("_gid")).distinct()
    tagged = games.join(landed, games["GAME_ID"] == landed["_gid"], "left")
    as_of_year = as_of.year - (1 if as_of.month < 10 else 0)
    reason = F.when(F.col("_gid").isNull(), F.lit("missing")).when(
        S.season_start_year("GAME_DATE") == as_of_year, F.lit("refresh")
    )
    return tagged.select("GAME_ID", "GAME_DATE", reason.alias("reason")).where(F.col("reason").isNotNull())


def pending_season_documents(details: DataFrame, as_of: dt.date) -> DataFrame:
    """Season documents of detail logs still to fetch: those never landed, and the running season's again."""
    running = as_of.year - (1 if as_of.month < 10 else 0)
    years = details.sparkSession.range(1946, running + 1).withColumnRenamed("id", "_year")
    expected = years.select(
        "_year", S.season_label("_year").alias("season"), F.explode(F.array(F.lit("Regular Season"), F.lit("Playoffs"))).alias("season_type")
    )
    landed = details.select("season", "season_type").distinct().withColumn("_landed", F.lit(True))
    reason = F.when(F.col("_landed").isNull(), "missing").when(F.col("_year") == running, "refresh")
    found = expected.join(landed, ["season", "season_type"], "left").select("season", "season_type", reason.alias("reason"))
    return found.where("reason is not null")


def directory_ids_by_final_year(directory: DataFrame, to_year: str | None = None) -> DataFrame:
    """Directory person ids, latest final season first, or those whose TO_YEAR equals ``to_year``."""
    ids = directory.select("PERSON_ID", "TO_YEAR")
    if to_year is not None:
        return ids.where(F.col("TO_YEAR") == to_year)
    return ids.orderBy(F.col("TO_YEAR").desc())


# Expected results as DuckDB SQL over the landed tables.

_LABEL = (
    "CAST({y} AS VARCHAR) || '-' || lpad(CAST(({y} + 1) % 100 AS VARCHAR), 2, '0')"
)

DECODE_SEASON_IDS_SQL = f"""
SELECT SEASON_ID,
       CASE substr(SEASON_ID, 1, 1) WHEN '2' THEN 'Regular Season' WHEN '4' THEN 'Playoffs' END AS phase,
       TRY_CAST(substr(SEASON_ID, 2) AS BIGINT) AS start_year,
       {_LABEL.format(y="TRY_CAST(substr(SEASON_ID, 2) AS BIGINT)")} AS season,
       '4' || substr(SEASON_ID, 2) AS playoff_id
FROM (SELECT DISTINCT SEASON_ID FROM team_game_logs WHERE SEASON_ID IS NOT NULL)
"""

SEASON_CALENDAR_SQL = f"""
SELECT GAME_DATE, y AS start_year, {_LABEL.format(y="y")} AS season FROM (
  SELECT DISTINCT GAME_DATE,
         CAST(year(GAME_DATE) - CASE WHEN month(GAME_DATE) < 10 THEN 1 ELSE 0 END AS BIGINT) AS y
  FROM team_game_logs WHERE GAME_DATE IS NOT NULL)
"""

GAME_LOG_ERAS_SQL = """
SELECT GAME_ID, d AS GAME_DATE, y AS season_year,
       CASE WHEN y < 2000 THEN 'B2000' ELSE 'A2000' END AS era_by_season,
       CASE WHEN year(d) < 2000 THEN 'B2000' ELSE 'A2000' END AS era_by_calendar
FROM (SELECT GAME_ID, max(GAME_DATE) AS d, TRY_CAST(substr(max(SEASON_ID), 2) AS BIGINT) AS y
      FROM team_game_logs GROUP BY GAME_ID)
"""

GAME_INDEX_SQL = "SELECT DISTINCT GAME_ID, GAME_DATE FROM team_game_logs"

EXPECTED_FETCH_SLICES_SQL = f"""
WITH last AS (
  SELECT CAST(year(d) - CASE WHEN month(d) < 10 THEN 1 ELSE 0 END AS BIGINT) AS y
  FROM (SELECT max(GAME_DATE) AS d FROM (SELECT GAME_DATE FROM player_game_logs UNION ALL
                                         SELECT GAME_DATE FROM team_game_logs))),
grid AS (SELECT CAST(r.range AS BIGINT) AS y, e.entity, t.season_type
         FROM last, range(1946, last.y + 1) r,
              (VALUES ('P'), ('T')) e(entity), (VALUES ('Regular Season'), ('Playoffs')) t(season_type)),
cnt AS (
  SELECT 'P' AS entity, season_type, y, count(*) AS n FROM (
    SELECT DISTINCT GAME_ID, PLAYER_ID, _SEASON_TYPE AS season_type, TRY_CAST(substr(SEASON_ID, 2) AS BIGINT) AS y
    FROM player_game_logs) GROUP BY ALL
  UNION ALL
  SELECT 'T' AS entity, season_type, y, count(*) AS n FROM (
    SELECT DISTINCT GAME_ID, TEAM_ID, _SEASON_TYPE AS season_type, TRY_CAST(substr(SEASON_ID, 2) AS BIGINT) AS y
    FROM team_game_logs) GROUP BY ALL)
SELECT {_LABEL.format(y="grid.y")} AS season, grid.entity, grid.season_type,
       CAST(coalesce(cnt.n, 0) AS BIGINT) AS staged_rows
FROM grid LEFT JOIN cnt ON grid.y = cnt.y AND grid.entity = cnt.entity AND grid.season_type = cnt.season_type
"""

PENDING_BOX_SCORE_GAMES_SQL = """
WITH a AS (SELECT max(GAME_DATE) AS d FROM team_game_logs),
g AS (SELECT DISTINCT GAME_ID, GAME_DATE FROM team_game_logs, a
      WHERE GAME_DATE >= DATE '1996-10-01' AND GAME_DATE <= a.d),
t AS (SELECT g.*, CASE
        WHEN NOT EXISTS (SELECT 1 FROM box_score_docs b WHERE b.game_id = g.GAME_ID) THEN 'missing'
        WHEN year(g.GAME_DATE) - CASE WHEN month(g.GAME_DATE) < 10 THEN 1 ELSE 0 END
           = (SELECT year(d) - CASE WHEN month(d) < 10 THEN 1 ELSE 0 END FROM a) THEN 'refresh' END AS reason
      FROM g)
SELECT * FROM t WHERE reason IS NOT NULL
"""

DIRECTORY_IDS_BY_FINAL_YEAR_SQL = "SELECT PERSON_ID, TO_YEAR FROM player_directory ORDER BY TO_YEAR DESC"


PENDING_SEASON_DOCUMENTS_SQL = """
WITH a AS (SELECT year(d) - CASE WHEN month(d) < 10 THEN 1 ELSE 0 END AS running FROM (SELECT max(GAME_DATE) AS d FROM player_game_logs)),
e AS (SELECT y, y || '-' || lpad(CAST((y + 1) % 100 AS VARCHAR), 2, '0') AS season, t AS season_type, running
      FROM a, range(1946, 2200) r(y), (VALUES ('Regular Season'), ('Playoffs')) v(t) WHERE y <= running)
SELECT e.season, e.season_type, CASE WHEN l.season IS NULL THEN 'missing' ELSE 'refresh' END AS reason
FROM e LEFT JOIN (SELECT DISTINCT season, season_type FROM player_detail_logs) l
  ON e.season = l.season AND e.season_type = l.season_type
WHERE l.season IS NULL OR e.y = e.running
"""
