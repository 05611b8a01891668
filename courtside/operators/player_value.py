"""What players are worth: records, projections, advanced averages and their teams without them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.latest import CURRENT_PLAYER_ROWS_SQL, CURRENT_TEAM_ROWS_SQL
from courtside.functions.seasons import REGULAR_SEASON
from courtside.operators.box_scores import BOX_SCORE_PLAYER_RECORDS_SQL
from courtside.operators.team_records import RATED_GAMES_SQL, game_sides

ADVANCED_MEANS = ("OFF_RATING", "DEF_RATING", "NET_RATING", "USG_PCT", "TS_PCT", "PACE")
#: Weights of the last three seasons in a projection, the latest first.
SEASON_WEIGHTS = (6, 3, 1)
#: Minutes of league-average scoring added to every player's own.
BALLAST = 1000


def career_scoring_record(rows: DataFrame) -> DataFrame:
    """Every spell in which one player alone held the record for career regular-season points.

    A tie at the top leaves the record where it is. Points are summed per
    player and date first, and the record itself is followed over dates only.
    """
    used = rows.where((F.col("_SEASON_TYPE") == REGULAR_SEASON) & F.col("PLAYER_ID").isNotNull())
    daily = used.groupBy("PLAYER_ID", "GAME_DATE").agg(F.sum(F.coalesce("PTS", F.lit(0))).alias("_day"))
    career = Window.partitionBy("PLAYER_ID").orderBy("GAME_DATE")
    totals = daily.select("PLAYER_ID", "GAME_DATE", F.sum("_day").over(career).alias("points"))
    by_date = totals.groupBy("GAME_DATE").agg(F.max("points").alias("_best"))
    # One row per date from here on.
    raised = by_date.withColumn(
        "_before", F.max("_best").over(Window.orderBy("GAME_DATE").rowsBetween(Window.unboundedPreceding, -1))
    ).where(F.col("_best") > F.coalesce("_before", F.lit(0))).select("GAME_DATE", F.col("_best").alias("points"))
    tops = totals.join(raised, ["GAME_DATE", "points"])
    alone = tops.groupBy(F.col("GAME_DATE").alias("taken_on"), "points").agg(F.count(F.lit(1)).alias("_n"), F.min("PLAYER_ID").alias("PLAYER_ID")).where("_n = 1")
    in_time = Window.orderBy("taken_on")
    spells = alone.withColumn("_holder", F.lag("PLAYER_ID").over(in_time)).where("_holder IS NULL OR _holder <> PLAYER_ID")
    names = used.groupBy("PLAYER_ID").agg(F.max("PLAYER_NAME").alias("name"))
    return spells.select(
        F.row_number().over(in_time).cast("bigint").alias("spell"), "PLAYER_ID", "taken_on", "points", F.lead("taken_on").over(in_time).alias("lost_on")
    ).join(names, "PLAYER_ID").select("spell", "PLAYER_ID", "name", "taken_on", "points", "lost_on")


def player_absence_impact(player_rows: DataFrame, team_rows: DataFrame) -> DataFrame:
    """How a team did in the games a player missed between the first and the last they played for it in a season.

    A team's games are summed up along its dates, so the games of a stint are
    the difference of two such sums. No player is paired with missed games.
    """
    margin = F.col("own.PTS") - F.col("other.PTS")
    games = game_sides(team_rows, ["PTS"]).select(
        "SEASON_ID", F.col("own.TEAM_ID").alias("TEAM_ID"), "GAME_ID", "GAME_DATE", F.col("won").cast("int").alias("won"), margin.alias("margin")
    )
    sums = {"games": F.count(F.lit(1)), "wins": F.sum("won"), "margins": F.count("margin"), "total": F.coalesce(F.sum("margin"), F.lit(0))}
    team = ["SEASON_ID", "TEAM_ID"]
    dates = games.groupBy(*team, "GAME_DATE").agg(*(value.alias(name) for name, value in sums.items()))
    so_far = Window.partitionBy(*team).orderBy("GAME_DATE")
    after = dates.select(*team, "GAME_DATE", *(F.sum(name).over(so_far).alias(name) for name in sums), *(F.col(name).alias(f"day_{name}") for name in sums))
    played = player_rows.where("MIN > 0 AND PLAYER_ID IS NOT NULL").select("GAME_ID", "TEAM_ID", "PLAYER_ID")
    stints = games.join(played, ["GAME_ID", "TEAM_ID"]).groupBy(*team, "PLAYER_ID").agg(
        F.min("GAME_DATE").alias("first"), F.max("GAME_DATE").alias("last"), *(value.alias(f"with_{name}") for name, value in sums.items())
    )

    def at(edge: str) -> DataFrame:
        return after.select(
            F.col("SEASON_ID").alias(f"{edge}_season"),
            F.col("TEAM_ID").alias(f"{edge}_team"),
            F.col("GAME_DATE").alias(f"{edge}_date"),
            *((F.col(name) - F.col(f"day_{name}") if edge == "first" else F.col(name)).alias(f"{edge}_{name}") for name in sums),
        )

    for edge in ("first", "last"):
        same = F.col("SEASON_ID").eqNullSafe(F.col(f"{edge}_season")) & (F.col("TEAM_ID") == F.col(f"{edge}_team"))
        stints = stints.join(at(edge), same & (F.col(edge) == F.col(f"{edge}_date")))
    without = {name: F.col(f"last_{name}") - F.col(f"first_{name}") - F.col(f"with_{name}") for name in sums}
    return stints.where(without["games"] > 0).select(
        *team,
        "PLAYER_ID",
        F.col("with_games").alias("played"),
        without["games"].alias("missed"),
        (F.col("with_wins") / F.col("with_games")).alias("win_rate_played"),
        (without["wins"] / without["games"]).alias("win_rate_missed"),
        F.try_divide("with_total", "with_margins").alias("margin_played"),
        F.try_divide(without["total"], without["margins"]).alias("margin_missed"),
    )


def player_scoring_projections(rows: DataFrame, weights: tuple[int, ...] = SEASON_WEIGHTS, ballast: int = BALLAST) -> DataFrame:
    """Points per 36 minutes expected of every player in a season from those before it, and what they scored.

    Earlier seasons count by ``weights``, the latest first; ``ballast``
    minutes at the league's rate draw players with few minutes towards it.
    """
    used = rows.where((F.col("_SEASON_TYPE") == REGULAR_SEASON) & (F.col("MIN") > 0)).dropna(subset=["PLAYER_ID", "SEASON_ID", "PTS"])
    seasons = used.groupBy("PLAYER_ID", F.expr("try_cast(substr(SEASON_ID, 2) AS bigint)").alias("year")).agg(
        F.sum("PTS").alias("points"), F.sum("MIN").alias("minutes")
    )
    latest = seasons.agg((F.max("year") + 1).alias("coming"))
    steps = F.explode(F.array(*(F.struct(F.lit(ago).alias("ago"), F.lit(weight).alias("weight")) for ago, weight in enumerate(weights, 1))))
    parts = seasons.select("*", steps.alias("step")).select(
        "PLAYER_ID",
        (F.col("year") + F.col("step.ago")).alias("year"),
        (F.col("points") * F.col("step.weight")).alias("p"),
        (F.col("minutes") * F.col("step.weight")).alias("m"),
    )
    own = parts.groupBy("PLAYER_ID", "year").agg(F.sum("p").alias("p"), F.sum("m").alias("m"))
    league = own.groupBy("year").agg((F.sum("p") / F.sum("m")).alias("rate"))
    return (
        own.join(F.broadcast(latest), F.col("year") <= F.col("coming"))  # latest: one row
        .join(league, "year")
        .join(seasons, ["PLAYER_ID", "year"], "left")
        .select(
            "PLAYER_ID",
            "year",
            (36 * (F.col("p") + ballast * F.col("rate")) / (F.col("m") + ballast)).alias("projected"),
            (36 * F.col("points") / F.col("minutes")).alias("actual"),
            F.coalesce("minutes", F.lit(0)).cast("bigint").alias("minutes"),
        )
    )


def player_advanced_seasons(records: DataFrame, team_logs: DataFrame) -> DataFrame:
    """Season means of the advanced ratings of every player, each game weighted by the possessions played.

    ``records`` are the player records of each game's latest document, with
    the game they were landed for as ``landed_game_id``.
    """
    seasons = team_logs.groupBy(F.col("GAME_ID").alias("landed_game_id")).agg(F.max("SEASON_ID").alias("SEASON_ID")).where("SEASON_ID IS NOT NULL")
    used = records.where("PLAYER_ID IS NOT NULL AND POSS > 0").join(seasons, "landed_game_id")

    def mean(column: str) -> F.Column:
        return F.try_divide(F.sum(F.col(column) * F.col("POSS")), F.sum(F.when(F.col(column).isNotNull(), F.col("POSS")))).alias(column.lower())

    return used.groupBy("SEASON_ID", "PLAYER_ID").agg(
        F.max("PLAYER_NAME").alias("name"),
        F.countDistinct("landed_game_id").alias("games"),
        F.sum("POSS").alias("possessions"),
        *map(mean, ADVANCED_MEANS),
    )


def player_profiles(directory: DataFrame, rows: DataFrame) -> DataFrame:
    """One nested row per player of the directory or the game logs: name, seasons by team, best game."""
    known = directory.where("PERSON_ID IS NOT NULL").groupBy(F.col("PERSON_ID").alias("PLAYER_ID")).agg(
        F.max("DISPLAY_FIRST_LAST").alias("_name"), F.max(F.col("ROSTERSTATUS") == 1).alias("active")
    )
    used = rows.where("PLAYER_ID IS NOT NULL")
    best = F.min(F.when(F.col("PTS").isNotNull(), F.struct((-F.col("PTS")).alias("less"), "GAME_DATE", "GAME_ID")))
    by_team = used.groupBy("PLAYER_ID", "SEASON_ID", "TEAM_ID").agg(
        F.count_if(F.col("MIN") > 0).alias("games"),
        *(F.sum(name.upper()).alias(name) for name in ("pts", "reb", "ast")),
        F.max("PLAYER_NAME").alias("_called"),
        best.alias("_best"),
    )
    season = F.struct("SEASON_ID", "TEAM_ID", "games", "pts", "reb", "ast")
    players = by_team.groupBy("PLAYER_ID").agg(
        F.sort_array(F.collect_list(season)).alias("seasons"), F.max("_called").alias("_called"), F.min("_best").alias("_best")
    )
    none = F.array().cast("array<struct<SEASON_ID:string,TEAM_ID:bigint,games:bigint,pts:bigint,reb:bigint,ast:bigint>>")
    game = F.struct(F.col("_best.GAME_ID").alias("GAME_ID"), F.col("_best.GAME_DATE").alias("GAME_DATE"), (-F.col("_best.less")).alias("pts"))
    return known.join(players, "PLAYER_ID", "full").select(
        "PLAYER_ID",
        F.coalesce("_name", "_called").alias("name"),
        "active",
        F.coalesce("seasons", none).alias("seasons"),
        F.when(F.col("_best").isNotNull(), game).alias("best_game"),
    )


# Expected results as DuckDB SQL over the landed tables.

CAREER_SCORING_RECORD_SQL = f"""
WITH r AS (SELECT * FROM ({CURRENT_PLAYER_ROWS_SQL}) WHERE _SEASON_TYPE = 'Regular Season' AND PLAYER_ID IS NOT NULL),
days AS (SELECT DISTINCT GAME_DATE AS d FROM r),
ran AS (SELECT PLAYER_ID, GAME_DATE AS since, sum(sum(coalesce(PTS, 0))) OVER w AS total, lead(GAME_DATE) OVER w AS until
        FROM r GROUP BY PLAYER_ID, GAME_DATE WINDOW w AS (PARTITION BY PLAYER_ID ORDER BY GAME_DATE)),
standing AS (SELECT d, PLAYER_ID, total FROM days JOIN ran ON d >= since AND (until IS NULL OR d < until) WHERE total > 0
             QUALIFY rank() OVER (PARTITION BY d ORDER BY total DESC) = 1),
sole AS (SELECT d, min(PLAYER_ID) AS p, min(total) AS total FROM standing GROUP BY d HAVING count(*) = 1),
spells AS (SELECT * FROM sole QUALIFY p IS DISTINCT FROM lag(p) OVER (ORDER BY d))
SELECT row_number() OVER (ORDER BY d) AS spell, p AS PLAYER_ID, (SELECT max(PLAYER_NAME) FROM r WHERE PLAYER_ID = p) AS name,
       d AS taken_on, CAST(total AS BIGINT) AS points, lead(d) OVER (ORDER BY d) AS lost_on FROM spells
"""

PLAYER_ABSENCE_IMPACT_SQL = f"""
WITH t AS ({CURRENT_TEAM_ROWS_SQL}), p AS ({CURRENT_PLAYER_ROWS_SQL}),
g AS (SELECT r.SEASON_ID, a.TEAM_ID, a.GAME_ID, r.GAME_DATE, a.WL = 'W' AS won, a.PTS - b.PTS AS margin
      FROM ({RATED_GAMES_SQL}) r JOIN t a ON a.GAME_ID = r.GAME_ID JOIN t b ON b.GAME_ID = r.GAME_ID AND b.TEAM_ID <> a.TEAM_ID),
on_court AS (SELECT g.*, p.PLAYER_ID FROM g JOIN p ON p.GAME_ID = g.GAME_ID AND p.TEAM_ID = g.TEAM_ID WHERE p.MIN > 0 AND PLAYER_ID IS NOT NULL),
s AS (SELECT SEASON_ID, TEAM_ID, PLAYER_ID, min(GAME_DATE) AS lo, max(GAME_DATE) AS hi FROM on_court GROUP BY ALL),
every AS (SELECT g.*, s.PLAYER_ID, o.PLAYER_ID IS NOT NULL AS here
          FROM s JOIN g ON g.SEASON_ID IS NOT DISTINCT FROM s.SEASON_ID AND g.TEAM_ID = s.TEAM_ID AND g.GAME_DATE BETWEEN lo AND hi
          LEFT JOIN on_court o ON o.GAME_ID = g.GAME_ID AND o.TEAM_ID = g.TEAM_ID AND o.PLAYER_ID = s.PLAYER_ID)
SELECT SEASON_ID, TEAM_ID, PLAYER_ID, count(*) FILTER (WHERE here) AS played, count(*) FILTER (WHERE NOT here) AS missed,
       avg(won::INT) FILTER (WHERE here) AS win_rate_played, avg(won::INT) FILTER (WHERE NOT here) AS win_rate_missed,
       avg(margin) FILTER (WHERE here) AS margin_played, avg(margin) FILTER (WHERE NOT here) AS margin_missed
FROM every GROUP BY SEASON_ID, TEAM_ID, PLAYER_ID HAVING count(*) FILTER (WHERE NOT here) > 0
"""

PLAYER_SCORING_PROJECTIONS_SQL = f"""
WITH s AS (SELECT PLAYER_ID, CAST(substr(SEASON_ID, 2) AS BIGINT) AS y, sum(PTS) AS pts, sum(MIN) AS mins FROM ({CURRENT_PLAYER_ROWS_SQL})
           WHERE _SEASON_TYPE = 'Regular Season' AND MIN > 0 AND PLAYER_ID IS NOT NULL AND SEASON_ID IS NOT NULL AND PTS IS NOT NULL GROUP BY ALL),
years AS (SELECT unnest(range(min(y) + 1, max(y) + 2)) AS year FROM s),
w AS (SELECT PLAYER_ID, year, sum(pts * f) AS p, sum(mins * f) AS m
      FROM (SELECT *, CASE year - y WHEN 1 THEN 6 WHEN 2 THEN 3 ELSE 1 END AS f FROM years JOIN s ON year - y BETWEEN 1 AND 3) GROUP BY ALL)
SELECT w.PLAYER_ID, year, 36 * (p + 1000 * (sum(p) OVER (PARTITION BY year)) / (sum(m) OVER (PARTITION BY year))) / (m + 1000) AS projected,
       36 * pts / mins AS actual, CAST(coalesce(mins, 0) AS BIGINT) AS minutes
FROM w LEFT JOIN s ON s.PLAYER_ID = w.PLAYER_ID AND s.y = year
"""


def _mean_sql(column: str) -> str:
    return f"sum({column} * POSS) / nullif(sum(POSS) FILTER (WHERE {column} IS NOT NULL), 0) AS {column.lower()}"


PLAYER_ADVANCED_SEASONS_SQL = f"""
WITH r AS (SELECT * FROM ({BOX_SCORE_PLAYER_RECORDS_SQL}) JOIN
             (SELECT game_id AS landed_game_id, max(fetched_at) AS fetched_at FROM box_score_docs GROUP BY ALL) USING (landed_game_id, fetched_at)),
s AS (SELECT GAME_ID AS landed_game_id, max(SEASON_ID) AS SEASON_ID FROM team_game_logs GROUP BY ALL)
SELECT s.SEASON_ID, PLAYER_ID, max(PLAYER_NAME) AS name, count(DISTINCT landed_game_id) AS games, CAST(sum(POSS) AS BIGINT) AS possessions,
  {", ".join(map(_mean_sql, ADVANCED_MEANS))}
FROM r JOIN s USING (landed_game_id) WHERE PLAYER_ID IS NOT NULL AND POSS > 0 AND s.SEASON_ID IS NOT NULL GROUP BY ALL
"""
