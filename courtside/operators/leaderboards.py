"""Career and season leaderboards over current player game-log rows.

Every function takes current player rows (see ``functions.latest``) and returns
a lazy DataFrame. Aggregations run with partial (map-side) aggregation, so a
player with a huge share of the rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.latest import CURRENT_PLAYER_ROWS_SQL
from courtside.functions.ranking import competition_rank, top_n
from courtside.functions.seasons import PLAYOFFS, REGULAR_SEASON

CAREER_STATS = ("PTS", "AST", "REB", "BLK", "STL", "FG3M", "MIN")


def _regular(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("_SEASON_TYPE") == REGULAR_SEASON)


def _playoffs(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("_SEASON_TYPE") == PLAYOFFS)


def _triple_double(pts: int = 10) -> F.Column:
    return (F.col("PTS") >= pts) & (F.col("REB") >= 10) & (F.col("AST") >= 10)


#: Start year of the first season with plus-minus.
PLUS_MINUS_SINCE = 1996


def career_totals(rows: DataFrame, stat: str) -> DataFrame:
    """Regular-season career total of ``stat`` per player, ranked with SQL RANK semantics."""
    agg = _regular(rows).groupBy("PLAYER_ID").agg(
        F.max("PLAYER_NAME").alias("name"), F.sum(stat).cast("bigint").alias("total")
    )
    ranked = competition_rank(agg, "total")
    return ranked.select(
        "rank", F.col("PLAYER_ID").alias("id"), "name", "total"
    ).orderBy(F.col("total").desc_nulls_last(), F.col("id").asc_nulls_last())


def career_triple_doubles(rows: DataFrame) -> DataFrame:
    """Regular-season games with 10+ points, rebounds and assists, counted and ranked per player."""
    agg = (
        _regular(rows)
        .where(_triple_double())
        .groupBy("PLAYER_ID")
        .agg(F.max("PLAYER_NAME").alias("name"), F.count(F.lit(1)).alias("triple_double_count"))
    )
    ranked = competition_rank(agg, "triple_double_count")
    return ranked.select(
        "rank", F.col("PLAYER_ID").alias("id"), "name", "triple_double_count"
    ).orderBy(F.col("triple_double_count").desc(), F.col("id").asc_nulls_last())


def three_point_leaders(rows: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` career regular-season three-point makers, with games and minutes played."""
    agg = _regular(rows).groupBy("PLAYER_ID").agg(
        F.max("PLAYER_NAME").alias("player_name"),
        F.sum("FG3M").cast("bigint").alias("total_fg3m"),
        F.count_if(F.col("MIN") != 0).cast("bigint").alias("total_games_played"),
        F.sum("MIN").cast("bigint").alias("total_minutes_played"),
    )
    top = top_n(agg, n, F.col("total_fg3m").desc_nulls_last(), F.col("PLAYER_ID").asc_nulls_last())
    return top.select("player_name", "total_fg3m", "total_games_played", "total_minutes_played")


def high_three_games(rows: DataFrame, made: int = 5) -> DataFrame:
    """Per player, regular-season and playoff games with at least ``made`` threes (zeros kept)."""
    agg = (
        rows.where(F.col("_SEASON_TYPE").isin(REGULAR_SEASON, PLAYOFFS))
        .groupBy("PLAYER_ID")
        .agg(
            F.max("PLAYER_NAME").alias("name"),
            F.count_if(F.col("FG3M") >= made).cast("bigint").alias("total_fg3m_over_5_time_games"),
        )
    )
    return agg.select(
        F.col("PLAYER_ID").alias("player_id"), "name", "total_fg3m_over_5_time_games"
    ).orderBy(F.col("total_fg3m_over_5_time_games").desc(), F.col("player_id").asc_nulls_last())


def efficient_scoring_games(rows: DataFrame, pts: int = 25, pct: float = 0.5, n: int = 20) -> DataFrame:
    """Top ``n`` names by playoff games with ``pts``+ points on ``pct``+ shooting."""
    agg = _playoffs(rows).groupBy("PLAYER_NAME").agg(
        F.count_if((F.col("PTS") >= pts) & (F.col("FG_PCT") >= pct)).cast("bigint").alias("games")
    )
    return top_n(agg, n, F.col("games").desc(), F.col("PLAYER_NAME").asc_nulls_last())


def playoff_triple_doubles(rows: DataFrame, at_least: int = 10) -> DataFrame:
    """Names with at least ``at_least`` playoff triple-doubles, with their playoff games."""
    agg = _playoffs(rows).groupBy("PLAYER_NAME").agg(
        F.count_if(_triple_double()).cast("bigint").alias("triple_double"),
        F.count_if(F.col("MIN") > 0).cast("bigint").alias("games"),
    )
    return (
        agg.where(F.col("triple_double") >= at_least)
        .select(F.col("PLAYER_NAME").alias("name"), "triple_double", "games")
        .orderBy(F.col("triple_double").desc(), F.col("name").asc_nulls_last())
    )


def playoff_runs(rows: DataFrame, pts: int = 600, reb: int = 200, ast: int = 175, stl: int = 40) -> DataFrame:
    """Playoff seasons of a player reaching all four totals."""
    agg = _playoffs(rows).groupBy("SEASON_ID", "PLAYER_ID").agg(
        F.max("PLAYER_NAME").alias("player_name"),
        F.sum("PTS").cast("bigint").alias("total_points"),
        F.sum("REB").cast("bigint").alias("total_rebounds"),
        F.sum("AST").cast("bigint").alias("total_assists"),
        F.sum("STL").cast("bigint").alias("total_steals"),
    )
    return agg.where(
        (F.col("total_points") >= pts)
        & (F.col("total_rebounds") >= reb)
        & (F.col("total_assists") >= ast)
        & (F.col("total_steals") >= stl)
    )


def milestone_seasons(rows: DataFrame, pts: int = 2000, n: int = 20) -> DataFrame:
    """Top ``n`` names by regular seasons with at least ``pts`` points."""
    seasons = _regular(rows).groupBy("PLAYER_NAME", "SEASON_ID").agg(F.sum("PTS").alias("season_pts"))
    agg = seasons.groupBy("PLAYER_NAME").agg(
        F.count_if(F.col("season_pts") >= pts).cast("bigint").alias("total_2000_cnt")
    )
    return top_n(agg, n, F.col("total_2000_cnt").desc(), F.col("PLAYER_NAME").asc_nulls_last())


def player_season_totals(rows: DataFrame) -> DataFrame:
    """Games played and main counting totals per player, season and season type."""
    return rows.groupBy("PLAYER_ID", "SEASON_ID", "_SEASON_TYPE").agg(
        F.max("PLAYER_NAME").alias("name"),
        F.count_if(F.col("MIN") > 0).cast("bigint").alias("games"),
        *[F.sum(s).cast("bigint").alias(s.lower()) for s in ("PTS", "REB", "AST", "STL", "BLK", "FG3M")],
    )


# Expected results as DuckDB SQL over the landed tables.


def career_totals_sql(stat: str, where: str = "TRUE") -> str:
    return f"""
WITH cur AS ({CURRENT_PLAYER_ROWS_SQL}),
agg AS (
  SELECT PLAYER_ID AS id, max(PLAYER_NAME) AS name, CAST(sum({stat}) AS BIGINT) AS total
  FROM cur WHERE _SEASON_TYPE = 'Regular Season' AND {where} GROUP BY PLAYER_ID
)
SELECT CAST(rank() OVER (ORDER BY total DESC NULLS LAST) AS BIGINT) AS rank, id, name, total
FROM agg ORDER BY total DESC NULLS LAST
"""


CAREER_POINTS_LEADERS_SQL = career_totals_sql("PTS")
CAREER_ASSISTS_LEADERS_SQL = career_totals_sql("AST")
CAREER_REBOUNDS_LEADERS_SQL = career_totals_sql("REB")
CAREER_BLOCKS_LEADERS_SQL = career_totals_sql("BLK")
CAREER_STEALS_LEADERS_SQL = career_totals_sql("STL")
CAREER_THREES_LEADERS_SQL = career_totals_sql("FG3M")
CAREER_MINUTES_LEADERS_SQL = career_totals_sql("MIN")
PLAYER_PLUS_MINUS_LEADERS_SQL = career_totals_sql("PLUS_MINUS", f"TRY_CAST(substr(SEASON_ID, 2) AS INT) >= {PLUS_MINUS_SINCE}")

CAREER_TRIPLE_DOUBLES_SQL = f"""
WITH cur AS ({CURRENT_PLAYER_ROWS_SQL}),
agg AS (
  SELECT PLAYER_ID AS id, max(PLAYER_NAME) AS name, count(*) AS triple_double_count
  FROM cur WHERE _SEASON_TYPE = 'Regular Season' AND PTS >= 10 AND REB >= 10 AND AST >= 10
  GROUP BY PLAYER_ID
)
SELECT CAST(rank() OVER (ORDER BY triple_double_count DESC) AS BIGINT) AS rank, id, name,
       CAST(triple_double_count AS BIGINT) AS triple_double_count
FROM agg
"""

THREE_POINT_LEADERS_SQL = f"""
WITH cur AS ({CURRENT_PLAYER_ROWS_SQL})
SELECT player_name, total_fg3m, total_games_played, total_minutes_played FROM (
  SELECT PLAYER_ID, max(PLAYER_NAME) AS player_name, CAST(sum(FG3M) AS BIGINT) AS total_fg3m,
         CAST(count(CASE WHEN MIN <> 0 THEN 1 END) AS BIGINT) AS total_games_played,
         CAST(sum(MIN) AS BIGINT) AS total_minutes_played
  FROM cur WHERE _SEASON_TYPE = 'Regular Season' GROUP BY PLAYER_ID
) ORDER BY total_fg3m DESC NULLS LAST, PLAYER_ID ASC NULLS LAST LIMIT 20
"""

FIVE_THREE_GAMES_SQL = f"""
WITH cur AS ({CURRENT_PLAYER_ROWS_SQL})
SELECT PLAYER_ID AS player_id, max(PLAYER_NAME) AS name,
       CAST(count(CASE WHEN FG3M >= 5 THEN 1 END) AS BIGINT) AS total_fg3m_over_5_time_games
FROM cur WHERE _SEASON_TYPE IN ('Regular Season', 'Playoffs') GROUP BY PLAYER_ID
"""

EFFICIENT_PLAYOFF_SCORERS_SQL = f"""
WITH cur AS ({CURRENT_PLAYER_ROWS_SQL})
SELECT PLAYER_NAME, CAST(count(CASE WHEN PTS >= 25 AND FG_PCT >= 0.5 THEN 1 END) AS BIGINT) AS games
FROM cur WHERE _SEASON_TYPE = 'Playoffs' GROUP BY PLAYER_NAME
ORDER BY games DESC, PLAYER_NAME ASC NULLS LAST LIMIT 20
"""

PLAYOFF_TRIPLE_DOUBLE_CLUB_SQL = f"""
WITH cur AS ({CURRENT_PLAYER_ROWS_SQL})
SELECT * FROM (
  SELECT PLAYER_NAME AS name,
         CAST(count(CASE WHEN PTS >= 10 AND AST >= 10 AND REB >= 10 THEN 1 END) AS BIGINT) AS triple_double,
         CAST(count(CASE WHEN MIN > 0 THEN 1 END) AS BIGINT) AS games
  FROM cur WHERE _SEASON_TYPE = 'Playoffs' GROUP BY PLAYER_NAME
) WHERE triple_double >= 10
"""

ALL_ROUND_PLAYOFF_RUNS_SQL = f"""
WITH cur AS ({CURRENT_PLAYER_ROWS_SQL})
SELECT * FROM (
  SELECT SEASON_ID, PLAYER_ID, max(PLAYER_NAME) AS player_name,
         CAST(sum(PTS) AS BIGINT) AS total_points, CAST(sum(REB) AS BIGINT) AS total_rebounds,
         CAST(sum(AST) AS BIGINT) AS total_assists, CAST(sum(STL) AS BIGINT) AS total_steals
  FROM cur WHERE _SEASON_TYPE = 'Playoffs' GROUP BY SEASON_ID, PLAYER_ID
) WHERE total_points >= 600 AND total_rebounds >= 200 AND total_assists >= 175 AND total_steals >= 40
"""

MILESTONE_SEASONS_SQL = f"""
WITH cur AS ({CURRENT_PLAYER_ROWS_SQL}),
s AS (SELECT PLAYER_NAME, SEASON_ID, sum(PTS) AS p FROM cur
      WHERE _SEASON_TYPE = 'Regular Season' GROUP BY PLAYER_NAME, SEASON_ID)
SELECT PLAYER_NAME, CAST(count(CASE WHEN p >= 2000 THEN 1 END) AS BIGINT) AS total_2000_cnt
FROM s GROUP BY PLAYER_NAME ORDER BY total_2000_cnt DESC, PLAYER_NAME ASC NULLS LAST LIMIT 20
"""

PLAYER_SEASON_TOTALS_SQL = f"""
WITH cur AS ({CURRENT_PLAYER_ROWS_SQL})
SELECT PLAYER_ID, SEASON_ID, _SEASON_TYPE, max(PLAYER_NAME) AS name,
       CAST(count(CASE WHEN MIN > 0 THEN 1 END) AS BIGINT) AS games,
       CAST(sum(PTS) AS BIGINT) AS pts, CAST(sum(REB) AS BIGINT) AS reb, CAST(sum(AST) AS BIGINT) AS ast,
       CAST(sum(STL) AS BIGINT) AS stl, CAST(sum(BLK) AS BIGINT) AS blk, CAST(sum(FG3M) AS BIGINT) AS fg3m
FROM cur GROUP BY PLAYER_ID, SEASON_ID, _SEASON_TYPE
"""
