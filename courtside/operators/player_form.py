"""Per-player game sequences: milestone games, rolling form, rookie seasons and team lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.latest import CURRENT_PLAYER_ROWS_SQL
from courtside.functions.seasons import PLAYOFFS, REGULAR_SEASON, playoff_id, season_id_label
from courtside.operators.podium import podium, podium_sql

PERIOD_PODIUM_STATS = ("PTS", "AST", "REB", "BLK", "STL")
PERIOD_PODIUM_NAMES = {"PTS": "scorer", "AST": "assist", "REB": "rebound", "BLK": "block", "STL": "steal"}


def career_milestone_games(rows: DataFrame, threshold: int = 1000) -> DataFrame:
    """The regular-season game in which each player's career points reached ``threshold``.

    The running total is built in two levels so no window holds a player's
    whole career: points are first summed per (player, date) with a partial
    aggregate, the crossing date is found with a running sum over the
    player's dates (bounded by the fixed calendar), and only the games of that
    one date are ordered by game id.
    """
    reg = rows.where(F.col("_SEASON_TYPE") == REGULAR_SEASON).select(
        "PLAYER_ID", "GAME_DATE", "GAME_ID", F.coalesce(F.col("PTS"), F.lit(0)).alias("_pts")
    )
    daily = reg.groupBy("PLAYER_ID", "GAME_DATE").agg(F.sum("_pts").alias("_day_pts"))
    w_days = Window.partitionBy("PLAYER_ID").orderBy("GAME_DATE").rowsBetween(Window.unboundedPreceding, 0)
    crossing = (
        daily.withColumn("_after", F.sum("_day_pts").over(w_days))
        .withColumn("_before", F.col("_after") - F.col("_day_pts"))
        .where((F.col("_after") >= threshold) & (F.col("_before") < threshold))
        .select(F.col("PLAYER_ID").alias("_pid"), F.col("GAME_DATE").alias("_date"), "_before")
    )
    cond = reg["PLAYER_ID"].eqNullSafe(crossing["_pid"]) & (reg["GAME_DATE"] == crossing["_date"])
    games = reg.join(crossing, cond, "inner")
    w_games = Window.partitionBy("PLAYER_ID", "GAME_DATE").orderBy("GAME_ID").rowsBetween(Window.unboundedPreceding, 0)
    ran = games.withColumn("career_pts_after", (F.col("_before") + F.sum("_pts").over(w_games)).cast("bigint"))
    first = ran.where(F.col("career_pts_after") >= threshold).withColumn(
        "_rn", F.row_number().over(Window.partitionBy("PLAYER_ID").orderBy("GAME_ID"))
    )
    return first.where("_rn = 1").select("PLAYER_ID", "GAME_ID", "GAME_DATE", "career_pts_after")


def rolling_scoring_form(rows: DataFrame, games: int = 10) -> DataFrame:
    """Every player game with the average points over it and the ``games - 1`` before it.

    Windows run per (player, calendar month), never over a whole career. Each
    month is given a halo: the ``games - 1`` games the player played before
    it. Those are always among the last ``games - 1`` games of earlier months,
    so only each month's tail is numbered per player (bounded by the
    calendar) and the halo is fetched with an equi-join on that numbering.
    """
    back = games - 1
    base = rows.select(
        "PLAYER_ID",
        "GAME_ID",
        "GAME_DATE",
        "PTS",
        (F.year("GAME_DATE") * 12 + F.month("GAME_DATE")).cast("bigint").alias("_month"),
    )
    month_w = Window.partitionBy("PLAYER_ID", "_month")
    tails = base.withColumn(
        "_from_end", F.row_number().over(month_w.orderBy(F.col("GAME_DATE").desc(), F.col("GAME_ID").desc()))
    ).where(F.col("_from_end") <= back)
    tails = tails.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("PLAYER_ID").orderBy("GAME_DATE", "GAME_ID"))
    ).drop("_from_end")
    per_month = tails.groupBy("PLAYER_ID", "_month").agg(F.count(F.lit(1)).alias("_tail_n"))
    before = per_month.withColumn(
        "_last_pos",
        F.coalesce(
            F.sum("_tail_n").over(
                Window.partitionBy("PLAYER_ID").orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    )
    wanted = before.where(F.col("_last_pos") > 0).select(
        F.col("PLAYER_ID").alias("_pid"),
        F.col("_month").alias("_target"),
        F.explode(F.sequence(F.greatest(F.col("_last_pos") - back + 1, F.lit(1)), F.col("_last_pos"))).alias("_pos"),
    )
    halo = tails.join(
        wanted, tails["PLAYER_ID"].eqNullSafe(wanted["_pid"]) & (tails["_pos"] == wanted["_pos"]), "inner"
    ).select("PLAYER_ID", "GAME_ID", "GAME_DATE", "PTS", F.col("_target").alias("_month"), F.lit(True).alias("_halo"))
    both = base.withColumn("_halo", F.lit(False)).unionByName(halo)
    w = month_w.orderBy("GAME_DATE", "GAME_ID").rowsBetween(-back, 0)
    ranked = both.select(
        "PLAYER_ID",
        "GAME_ID",
        "GAME_DATE",
        "_halo",
        F.count(F.lit(1)).over(w).cast("bigint").alias("window_games"),
        F.avg("PTS").over(w).cast("double").alias("avg_pts"),
    )
    return ranked.where(~F.col("_halo")).drop("_halo")


def teammate_triple_doubles(rows: DataFrame, pts: int = 20, players: int = 2) -> DataFrame:
    """Lines of 20/10/10 from (game, team) groups that have at least ``players`` of them."""
    lines = rows.where(
        (F.col("PTS") >= pts) & (F.col("AST") >= 10) & (F.col("REB") >= 10) & F.col("TEAM_ID").isNotNull()
    )
    w = Window.partitionBy("GAME_ID", "TEAM_ID")
    tagged = lines.withColumn("_n", F.count(F.lit(1)).over(w)).withColumn("_date", F.max("GAME_DATE").over(w))
    return (
        tagged.where((F.col("_n") >= players) & (F.col("GAME_DATE") == F.col("_date")))
        .select(
            "GAME_DATE",
            "_SEASON_TYPE",
            "MATCHUP",
            "TEAM_ABBREVIATION",
            "PLAYER_NAME",
            "PTS",
            "AST",
            "REB",
            "BLK",
            "STL",
            "MIN",
        )
        .orderBy("GAME_DATE", "MATCHUP", "PLAYER_NAME")
    )


def rookie_playoff_points(rows: DataFrame, since: str = "42000", pts: int = 85) -> DataFrame:
    """Players with at least ``pts`` playoff points in their rookie season, playoffs from ``since``."""
    rookie = (
        rows.where(F.col("_SEASON_TYPE") == REGULAR_SEASON)
        .groupBy("PLAYER_ID")
        .agg(F.min("SEASON_ID").alias("_rookie"))
        .select(F.col("PLAYER_ID").alias("_pid"), playoff_id("_rookie").alias("_rookie_playoffs"))
    )
    playoffs = (
        rows.where((F.col("_SEASON_TYPE") == PLAYOFFS) & (F.col("SEASON_ID") >= since))
        .groupBy("PLAYER_ID", "SEASON_ID")
        .agg(
            F.max("PLAYER_NAME").alias("player_name"),
            F.sum("PTS").cast("bigint").alias("total"),
            F.count_if(F.col("MIN") > 0).cast("bigint").alias("game"),
        )
    )
    cond = playoffs["PLAYER_ID"].eqNullSafe(rookie["_pid"]) & (playoffs["SEASON_ID"] == rookie["_rookie_playoffs"])
    return (
        playoffs.join(rookie, cond, "inner")
        .where(F.col("total") >= pts)
        .select(season_id_label("SEASON_ID").alias("season"), "player_name", "total", "game")
        .orderBy("season", F.col("total").desc(), "player_name")
    )


def period_podium(rows: DataFrame, start: str = "2021-01-20", end: str = "2025-01-20", k: int = 3) -> DataFrame:
    """Top ``k`` regular-season names in a date range for five statistics, in one row."""
    in_range = rows.where(
        (F.col("_SEASON_TYPE") == REGULAR_SEASON)
        & F.col("GAME_DATE").between(F.to_date(F.lit(start)), F.to_date(F.lit(end)))
    )
    pod = podium(in_range, "PLAYER_NAME", PERIOD_PODIUM_STATS, "_top_{stat}{suffix}", "total_{stat}{suffix}", k)
    renames = {
        f"_top_{s.lower()}{sfx}": f"top_{PERIOD_PODIUM_NAMES[s]}{sfx}"
        for s in PERIOD_PODIUM_STATS
        for sfx in ["", *[str(i) for i in range(2, k + 1)]]
    }
    return pod.select(*[F.col(c).alias(renames.get(c, c)) for c in pod.columns])


# Expected results as DuckDB SQL over the landed tables.

CAREER_MILESTONE_GAMES_SQL = f"""
WITH cur AS ({CURRENT_PLAYER_ROWS_SQL}),
r AS (SELECT PLAYER_ID, GAME_ID, GAME_DATE,
             sum(coalesce(PTS, 0)) OVER (PARTITION BY PLAYER_ID ORDER BY GAME_DATE, GAME_ID
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
      FROM cur WHERE _SEASON_TYPE = 'Regular Season')
SELECT PLAYER_ID, GAME_ID, GAME_DATE, CAST(run AS BIGINT) AS career_pts_after FROM r WHERE run >= 1000
QUALIFY row_number() OVER (PARTITION BY PLAYER_ID ORDER BY GAME_DATE, GAME_ID) = 1
"""

ROLLING_SCORING_FORM_SQL = f"""
WITH cur AS ({CURRENT_PLAYER_ROWS_SQL})
SELECT PLAYER_ID, GAME_ID, GAME_DATE,
       CAST(count(*) OVER w AS BIGINT) AS window_games, CAST(avg(PTS) OVER w AS DOUBLE) AS avg_pts
FROM cur
WINDOW w AS (PARTITION BY PLAYER_ID ORDER BY GAME_DATE, GAME_ID ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
"""

TEAMMATE_TRIPLE_DOUBLES_SQL = f"""
WITH cur AS ({CURRENT_PLAYER_ROWS_SQL}),
l AS (SELECT * FROM cur WHERE PTS >= 20 AND AST >= 10 AND REB >= 10 AND TEAM_ID IS NOT NULL),
g AS (SELECT GAME_ID, TEAM_ID, max(GAME_DATE) AS d FROM l GROUP BY GAME_ID, TEAM_ID HAVING count(*) >= 2)
SELECT g.d AS GAME_DATE, l._SEASON_TYPE, l.MATCHUP, l.TEAM_ABBREVIATION, l.PLAYER_NAME,
       l.PTS, l.AST, l.REB, l.BLK, l.STL, l.MIN
FROM l JOIN g ON l.GAME_ID = g.GAME_ID AND l.TEAM_ID = g.TEAM_ID AND l.GAME_DATE = g.d
"""

ROOKIE_PLAYOFF_POINTS_SQL = f"""
WITH cur AS ({CURRENT_PLAYER_ROWS_SQL}),
rk AS (SELECT PLAYER_ID, '4' || substr(min(SEASON_ID), 2) AS pid
       FROM cur WHERE _SEASON_TYPE = 'Regular Season' GROUP BY PLAYER_ID),
po AS (SELECT PLAYER_ID, SEASON_ID, max(PLAYER_NAME) AS player_name, CAST(sum(PTS) AS BIGINT) AS total,
              CAST(count(CASE WHEN MIN > 0 THEN 1 END) AS BIGINT) AS game
       FROM cur WHERE _SEASON_TYPE = 'Playoffs' AND SEASON_ID >= '42000' GROUP BY PLAYER_ID, SEASON_ID)
SELECT CAST(CAST(substr(po.SEASON_ID, 2) AS BIGINT) AS VARCHAR) || '-' ||
       lpad(CAST((CAST(substr(po.SEASON_ID, 2) AS BIGINT) + 1) % 100 AS VARCHAR), 2, '0') AS season,
       player_name, total, game
FROM po JOIN rk ON po.PLAYER_ID IS NOT DISTINCT FROM rk.PLAYER_ID AND po.SEASON_ID = rk.pid
WHERE total >= 85
"""

PERIOD_PODIUM_SQL = (
    f"WITH cur AS ({CURRENT_PLAYER_ROWS_SQL}), "
    "rng AS (SELECT * FROM cur WHERE _SEASON_TYPE = 'Regular Season' "
    "AND GAME_DATE BETWEEN DATE '2021-01-20' AND DATE '2025-01-20'), "
    + podium_sql(
        "rng",
        "PLAYER_NAME",
        PERIOD_PODIUM_STATS,
        lambda s, i: f"top_{PERIOD_PODIUM_NAMES[s]}{'' if i == 1 else i}",
        lambda s, i: f"total_{s.lower()}{'' if i == 1 else i}",
        "NULL",
        "NULL",
    )
)


def teammate_pair_records(rows: DataFrame) -> DataFrame:
    """Games and wins together of every two players who played for one team in the same game.

    Pairs are made within a team's line-up of one game, so their number follows
    the size of line-ups, and they are summed before they are shuffled.
    """
    played = rows.where("PLAYER_ID IS NOT NULL AND TEAM_ID IS NOT NULL AND MIN > 0")
    member = F.struct(F.col("PLAYER_ID").alias("id"), F.coalesce(F.col("WL") == "W", F.lit(False)).alias("won"), F.col("GAME_DATE").alias("day"))
    lineups = played.groupBy("GAME_ID", "TEAM_ID").agg(F.array_sort(F.collect_list(member)).alias("_players"))
    pairs = F.expr(
        "flatten(transform(_players, (a, i) -> transform(slice(_players, i + 2, size(_players)), b -> struct("
        "a.id AS player_a, b.id AS player_b, a.won OR b.won AS won, least(a.day, b.day) AS first, greatest(a.day, b.day) AS last))))"
    )
    return (
        lineups.select(F.inline(pairs))
        .groupBy("player_a", "player_b")
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.count_if("won").alias("wins"),
            F.min("first").alias("first_game"),
            F.max("last").alias("last_game"),
        )
    )


TEAMMATE_PAIR_RECORDS_SQL = f"""
WITH p AS (SELECT * FROM ({CURRENT_PLAYER_ROWS_SQL}) WHERE PLAYER_ID IS NOT NULL AND TEAM_ID IS NOT NULL AND MIN > 0)
SELECT a.PLAYER_ID AS player_a, b.PLAYER_ID AS player_b, count(*) AS games,
  count(*) FILTER (WHERE a.WL = 'W' OR b.WL = 'W') AS wins, min(a.GAME_DATE) AS first_game, max(a.GAME_DATE) AS last_game
FROM p a JOIN p b ON a.GAME_ID = b.GAME_ID AND a.TEAM_ID = b.TEAM_ID AND a.PLAYER_ID < b.PLAYER_ID GROUP BY ALL
"""
