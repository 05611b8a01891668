"""Team records over current team rows: standings, streaks and head-to-head.

Team-season groups are skewed (one franchise plays about a fifth of all games),
so the streak jobs avoid a window over whole team-seasons where they can:
the opening streak is the number of games before the first loss, found with a
partial aggregate and a join on the (team, season) key, which is bounded by
the fixed franchise list and time span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.latest import CURRENT_TEAM_ROWS_SQL
from courtside.functions.ranking import competition_rank
from courtside.functions.seasons import REGULAR_SEASON, season_id_label


def _regular(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("_SEASON_TYPE") == REGULAR_SEASON)


def _order_key() -> F.Column:
    # Games of a team-season are ordered by date, then game id.
    return F.struct(F.col("GAME_DATE"), F.col("GAME_ID"))


def season_standings(team_rows: DataFrame) -> DataFrame:
    """Wins, losses, winning percentage and in-season standing of every team."""
    agg = _regular(team_rows).groupBy("SEASON_ID", "TEAM_ID").agg(
        F.count_if(F.col("WL") == "W").cast("bigint").alias("wins"),
        F.count_if(F.col("WL") == "L").cast("bigint").alias("losses"),
    )
    agg = agg.withColumn(
        "win_pct",
        F.when(
            F.col("wins") + F.col("losses") > 0, F.col("wins") / (F.col("wins") + F.col("losses"))
        ).cast("double"),
    )
    ranked = competition_rank(agg, "win_pct", "standing", partition_cols=["SEASON_ID"])
    return ranked.select("SEASON_ID", "TEAM_ID", "wins", "losses", "win_pct", "standing")


def opening_win_streaks(team_rows: DataFrame) -> DataFrame:
    """Games before each team-season's first regular-season loss (NULL results extend the run)."""
    reg = _regular(team_rows).select("SEASON_ID", "TEAM_ID", "TEAM_NAME", "GAME_DATE", "GAME_ID", "WL")
    first_loss = (
        reg.where(F.col("WL") == "L")
        .groupBy("SEASON_ID", "TEAM_ID")
        .agg(F.min(_order_key()).alias("_first_loss"))
        .withColumnsRenamed({"SEASON_ID": "_fl_season", "TEAM_ID": "_fl_team"})
    )
    cond = reg["SEASON_ID"].eqNullSafe(first_loss["_fl_season"]) & reg["TEAM_ID"].eqNullSafe(first_loss["_fl_team"])
    joined = reg.join(first_loss, cond, "left").drop("_fl_season", "_fl_team")
    before = joined.where(F.col("_first_loss").isNull() | (_order_key() < F.col("_first_loss")))
    agg = before.groupBy("SEASON_ID", "TEAM_ID", "TEAM_NAME").agg(
        F.count(F.lit(1)).cast("bigint").alias("opening_win_streak")
    )
    return agg.select(
        season_id_label("SEASON_ID").alias("season"), "TEAM_ID", "TEAM_NAME", "opening_win_streak"
    ).orderBy(F.col("opening_win_streak").desc(), "season", "TEAM_ID", "TEAM_NAME")


# A segment summarises consecutive games, combined left to right: games, whether all
# were wins, the leading and trailing win runs (with the date the leading run ends
# and the trailing run starts), and the earliest longest win run with its dates.


def _combine(a: str, b: str) -> str:
    """SQL expression merging segment ``a`` followed by segment ``b``."""
    mid = f"({a}.suf + {b}.pre)"
    mid_start = f"(CASE WHEN {a}.suf > 0 THEN {a}.suf_start ELSE {b}.first_date END)"
    mid_end = f"(CASE WHEN {b}.pre > 0 THEN {b}.pre_end ELSE {a}.last_date END)"
    pick_a = f"({a}.best >= {mid} AND {a}.best >= {b}.best)"
    pick_mid = f"({mid} >= {b}.best)"
    return f"""named_struct(
        'n', {a}.n + {b}.n,
        'allw', {a}.allw AND {b}.allw,
        'pre', CASE WHEN {a}.allw THEN {a}.n + {b}.pre ELSE {a}.pre END,
        'pre_end', CASE WHEN {a}.allw THEN (CASE WHEN {b}.pre > 0 THEN {b}.pre_end ELSE {a}.last_date END)
                        ELSE {a}.pre_end END,
        'suf', CASE WHEN {b}.allw THEN {b}.n + {a}.suf ELSE {b}.suf END,
        'suf_start', CASE WHEN {b}.allw THEN (CASE WHEN {a}.suf > 0 THEN {a}.suf_start ELSE {b}.first_date END)
                          ELSE {b}.suf_start END,
        'best', CASE WHEN {pick_a} THEN {a}.best WHEN {pick_mid} THEN {mid} ELSE {b}.best END,
        'best_start', CASE WHEN {pick_a} THEN {a}.best_start WHEN {pick_mid} THEN {mid_start} ELSE {b}.best_start END,
        'best_end', CASE WHEN {pick_a} THEN {a}.best_end WHEN {pick_mid} THEN {mid_end} ELSE {b}.best_end END,
        'first_date', coalesce({a}.first_date, {b}.first_date),
        'last_date', coalesce({b}.last_date, {a}.last_date))"""


_EMPTY = (
    "named_struct('n', 0L, 'allw', true, 'pre', 0L, 'pre_end', CAST(NULL AS DATE), 'suf', 0L,"
    " 'suf_start', CAST(NULL AS DATE), 'best', 0L, 'best_start', CAST(NULL AS DATE),"
    " 'best_end', CAST(NULL AS DATE), 'first_date', CAST(NULL AS DATE), 'last_date', CAST(NULL AS DATE))"
)


def _game_segment(win: str, date: str) -> str:
    return (
        f"named_struct('n', 1L, 'allw', {win}, 'pre', CASE WHEN {win} THEN 1L ELSE 0L END, 'pre_end', "
        f"CASE WHEN {win} THEN {date} END, 'suf', CASE WHEN {win} THEN 1L ELSE 0L END, 'suf_start', "
        f"CASE WHEN {win} THEN {date} END, 'best', CASE WHEN {win} THEN 1L ELSE 0L END, 'best_start', "
        f"CASE WHEN {win} THEN {date} END, 'best_end', CASE WHEN {win} THEN {date} END, "
        f"'first_date', {date}, 'last_date', {date})"
    )


def longest_win_streaks(team_rows: DataFrame) -> DataFrame:
    """Longest run of consecutive regular-season wins per team-season, with its first and last date.

    Runs are summarised without a window over a whole team-season: each
    team's games of one date are folded in game-id order into a segment
    summary, and the day summaries (at most one per calendar day) are folded
    in date order. Combining summaries is associative, so no task ever holds a
    team-season's games row by row.
    """
    reg = _regular(team_rows).where(F.col("WL").isNotNull()).select(
        "SEASON_ID", "TEAM_ID", "GAME_DATE", "GAME_ID", (F.col("WL") == "W").alias("_win")
    )
    days = reg.groupBy("SEASON_ID", "TEAM_ID", "GAME_DATE").agg(
        F.sort_array(F.collect_list(F.struct("GAME_ID", "_win"))).alias("_games")
    )
    game = f"({_game_segment('g._win', 'GAME_DATE')})"
    day_seg = F.expr(f"aggregate(_games, {_EMPTY}, (acc, g) -> {_combine('acc', game)})")
    days = days.select("SEASON_ID", "TEAM_ID", "GAME_DATE", day_seg.alias("_seg"))
    seasons = days.groupBy("SEASON_ID", "TEAM_ID").agg(
        F.sort_array(F.collect_list(F.struct("GAME_DATE", "_seg"))).alias("_days")
    )
    season_seg = F.expr(f"aggregate(_days, {_EMPTY}, (acc, d) -> {_combine('acc', 'd._seg')})")
    out = seasons.select("SEASON_ID", "TEAM_ID", season_seg.alias("_s"))
    return out.select(
        "SEASON_ID",
        "TEAM_ID",
        F.col("_s.best").cast("bigint").alias("longest_streak"),
        F.when(F.col("_s.best") > 0, F.col("_s.best_start")).alias("streak_start"),
        F.when(F.col("_s.best") > 0, F.col("_s.best_end")).alias("streak_end"),
    )


def rated_games(team_rows: DataFrame) -> DataFrame:
    """Games with exactly two current rows of different teams, one win and one loss.

    -> GAME_ID, GAME_DATE, SEASON_ID, _SEASON_TYPE, winner_id, loser_id,
    winner_margin, loser_margin (PLUS_MINUS of each side's row).
    """
    g = team_rows.groupBy("GAME_ID").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("TEAM_ID").alias("_ids"),
        F.min("TEAM_ID").alias("_lo"),
        F.max("TEAM_ID").alias("_hi"),
        F.count_if(F.col("WL") == "W").alias("_w"),
        F.count_if(F.col("WL") == "L").alias("_l"),
        F.max("GAME_DATE").alias("GAME_DATE"),
        F.max("SEASON_ID").alias("SEASON_ID"),
        F.max("_SEASON_TYPE").alias("_SEASON_TYPE"),
        F.max(F.when(F.col("WL") == "W", F.col("TEAM_ID"))).alias("winner_id"),
        F.max(F.when(F.col("WL") == "L", F.col("TEAM_ID"))).alias("loser_id"),
        F.max(F.when(F.col("WL") == "W", F.col("PLUS_MINUS"))).alias("winner_margin"),
        F.max(F.when(F.col("WL") == "L", F.col("PLUS_MINUS"))).alias("loser_margin"),
    )
    ok = (
        (F.col("_rows") == 2)
        & (F.col("_ids") == 2)
        & (F.col("_lo") < F.col("_hi"))
        & (F.col("_w") == 1)
        & (F.col("_l") == 1)
    )
    return g.where(ok).select(
        "GAME_ID", "GAME_DATE", "SEASON_ID", "_SEASON_TYPE", "winner_id", "loser_id", "winner_margin", "loser_margin"
    )


def head_to_head_records(team_rows: DataFrame) -> DataFrame:
    """All-time record of every pair of teams that met, by season type (team_a < team_b)."""
    games = rated_games(team_rows)
    a = F.least("winner_id", "loser_id")
    b = F.greatest("winner_id", "loser_id")
    return (
        games.select(a.alias("team_a"), b.alias("team_b"), "_SEASON_TYPE", "winner_id")
        .groupBy("team_a", "team_b", "_SEASON_TYPE")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("games"),
            F.count_if(F.col("winner_id") == F.col("team_a")).cast("bigint").alias("a_wins"),
            F.count_if(F.col("winner_id") == F.col("team_b")).cast("bigint").alias("b_wins"),
        )
    )


# Expected results as DuckDB SQL over the landed tables.

SEASON_STANDINGS_SQL = f"""
WITH cur AS ({CURRENT_TEAM_ROWS_SQL}),
a AS (SELECT SEASON_ID, TEAM_ID, CAST(count(CASE WHEN WL = 'W' THEN 1 END) AS BIGINT) AS wins,
             CAST(count(CASE WHEN WL = 'L' THEN 1 END) AS BIGINT) AS losses
      FROM cur WHERE _SEASON_TYPE = 'Regular Season' GROUP BY SEASON_ID, TEAM_ID),
b AS (SELECT *, CASE WHEN wins + losses > 0 THEN wins / (wins + losses) END AS win_pct FROM a)
SELECT SEASON_ID, TEAM_ID, wins, losses, win_pct,
       CAST(rank() OVER (PARTITION BY SEASON_ID ORDER BY win_pct DESC NULLS LAST) AS BIGINT) AS standing
FROM b
"""

OPENING_WIN_STREAKS_SQL = f"""
WITH cur AS ({CURRENT_TEAM_ROWS_SQL}),
r AS (SELECT SEASON_ID, TEAM_ID, TEAM_NAME,
             sum(CASE WHEN WL = 'L' THEN 1 ELSE 0 END) OVER (
               PARTITION BY SEASON_ID, TEAM_ID ORDER BY GAME_DATE, GAME_ID
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS losses_so_far
      FROM cur WHERE _SEASON_TYPE = 'Regular Season')
SELECT CAST(CAST(substr(SEASON_ID, 2) AS BIGINT) AS VARCHAR) || '-' ||
       lpad(CAST((CAST(substr(SEASON_ID, 2) AS BIGINT) + 1) % 100 AS VARCHAR), 2, '0') AS season,
       TEAM_ID, TEAM_NAME, CAST(count(*) AS BIGINT) AS opening_win_streak
FROM r WHERE losses_so_far = 0 GROUP BY SEASON_ID, TEAM_ID, TEAM_NAME
"""

LONGEST_WIN_STREAKS_SQL = f"""
WITH cur AS ({CURRENT_TEAM_ROWS_SQL}),
r AS (SELECT SEASON_ID, TEAM_ID, GAME_DATE, GAME_ID, WL,
             row_number() OVER (PARTITION BY SEASON_ID, TEAM_ID ORDER BY GAME_DATE, GAME_ID)
             - sum(CASE WHEN WL = 'W' THEN 1 ELSE 0 END) OVER (PARTITION BY SEASON_ID, TEAM_ID
                 ORDER BY GAME_DATE, GAME_ID ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
      FROM cur WHERE _SEASON_TYPE = 'Regular Season' AND WL IS NOT NULL),
runs AS (SELECT SEASON_ID, TEAM_ID, grp, count(*) AS len, min(GAME_DATE) AS s, max(GAME_DATE) AS e,
                min(GAME_DATE || GAME_ID) AS k
         FROM r WHERE WL = 'W' GROUP BY SEASON_ID, TEAM_ID, grp),
best AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY SEASON_ID, TEAM_ID ORDER BY len DESC, k) = 1),
teams AS (SELECT DISTINCT SEASON_ID, TEAM_ID FROM r)
SELECT t.SEASON_ID, t.TEAM_ID, CAST(coalesce(b.len, 0) AS BIGINT) AS longest_streak,
       b.s AS streak_start, b.e AS streak_end
FROM teams t LEFT JOIN best b ON t.SEASON_ID IS NOT DISTINCT FROM b.SEASON_ID AND t.TEAM_ID IS NOT DISTINCT FROM b.TEAM_ID
"""

RATED_GAMES_SQL = f"""
WITH cur AS ({CURRENT_TEAM_ROWS_SQL})
SELECT GAME_ID, max(GAME_DATE) AS GAME_DATE, max(SEASON_ID) AS SEASON_ID, max(_SEASON_TYPE) AS _SEASON_TYPE,
       max(CASE WHEN WL = 'W' THEN TEAM_ID END) AS winner_id, max(CASE WHEN WL = 'L' THEN TEAM_ID END) AS loser_id,
       max(CASE WHEN WL = 'W' THEN PLUS_MINUS END) AS winner_margin,
       max(CASE WHEN WL = 'L' THEN PLUS_MINUS END) AS loser_margin
FROM cur GROUP BY GAME_ID
HAVING count(*) = 2 AND count(TEAM_ID) = 2 AND min(TEAM_ID) < max(TEAM_ID)
   AND count(CASE WHEN WL = 'W' THEN 1 END) = 1 AND count(CASE WHEN WL = 'L' THEN 1 END) = 1
"""

HEAD_TO_HEAD_RECORDS_SQL = f"""
WITH g AS ({RATED_GAMES_SQL})
SELECT least(winner_id, loser_id) AS team_a, greatest(winner_id, loser_id) AS team_b, _SEASON_TYPE,
       CAST(count(*) AS BIGINT) AS games,
       CAST(count(CASE WHEN winner_id = least(winner_id, loser_id) THEN 1 END) AS BIGINT) AS a_wins,
       CAST(count(CASE WHEN winner_id = greatest(winner_id, loser_id) THEN 1 END) AS BIGINT) AS b_wins
FROM g GROUP BY 1, 2, 3
"""


def playoff_series_results(team_rows: DataFrame) -> DataFrame:
    """Every playoff series: the two teams of a season that met, games played, wins and the series winner.

    A series is all rated playoff games of one season between one pair of
    teams (team_a < team_b); the winner is the team with more wins, NULL on a tie.
    """
    games = rated_games(team_rows).where(F.col("_SEASON_TYPE") == "Playoffs")
    a = F.least("winner_id", "loser_id")
    b = F.greatest("winner_id", "loser_id")
    per = games.select("SEASON_ID", a.alias("team_a"), b.alias("team_b"), "winner_id", "GAME_DATE").groupBy(
        "SEASON_ID", "team_a", "team_b"
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("games"),
        F.count_if(F.col("winner_id") == F.col("team_a")).cast("bigint").alias("a_wins"),
        F.count_if(F.col("winner_id") == F.col("team_b")).cast("bigint").alias("b_wins"),
        F.min("GAME_DATE").alias("first_game"),
        F.max("GAME_DATE").alias("last_game"),
    )
    winner = F.when(F.col("a_wins") > F.col("b_wins"), F.col("team_a")).when(
        F.col("b_wins") > F.col("a_wins"), F.col("team_b")
    )
    return per.withColumn("series_winner", winner)


PLAYOFF_SERIES_RESULTS_SQL = f"""
WITH g AS ({RATED_GAMES_SQL})
SELECT SEASON_ID, team_a, team_b, CAST(count(*) AS BIGINT) AS games,
       CAST(count(CASE WHEN winner_id = team_a THEN 1 END) AS BIGINT) AS a_wins,
       CAST(count(CASE WHEN winner_id = team_b THEN 1 END) AS BIGINT) AS b_wins,
       min(GAME_DATE) AS first_game, max(GAME_DATE) AS last_game,
       CASE WHEN count(CASE WHEN winner_id = team_a THEN 1 END) > count(CASE WHEN winner_id = team_b THEN 1 END) THEN team_a
            WHEN count(CASE WHEN winner_id = team_b THEN 1 END) > count(CASE WHEN winner_id = team_a THEN 1 END) THEN team_b
       END AS series_winner
FROM (SELECT *, least(winner_id, loser_id) AS team_a, greatest(winner_id, loser_id) AS team_b FROM g
      WHERE _SEASON_TYPE = 'Playoffs')
GROUP BY SEASON_ID, team_a, team_b
"""


def season_series_sweeps(team_rows: DataFrame) -> DataFrame:
    """Playoff series in which one team won every game."""
    series = playoff_series_results(team_rows).where((F.col("a_wins") == 0) | (F.col("b_wins") == 0))
    loser = F.when(F.col("series_winner") == F.col("team_a"), F.col("team_b")).otherwise(F.col("team_a"))
    return series.select(
        "SEASON_ID", F.col("series_winner").alias("winner_id"), loser.alias("loser_id"), "games", "first_game", "last_game"
    )


SEASON_SERIES_SWEEPS_SQL = f"""
SELECT SEASON_ID, winner_id, loser_id, games, first_game, last_game FROM (
  SELECT SEASON_ID, series_winner AS winner_id, team_a + team_b - series_winner AS loser_id,
         games, first_game, last_game, a_wins, b_wins FROM ({PLAYOFF_SERIES_RESULTS_SQL}))
WHERE least(a_wins, b_wins) = 0
"""


def back_to_back_fatigue(team_rows: DataFrame) -> DataFrame:
    """Per season and team: games on the day after another game against a team that had rested, and how many it won."""
    days = team_rows.where("TEAM_ID is not null").select("TEAM_ID", F.date_add("GAME_DATE", 1).alias("_day")).distinct()
    own = team_rows.select("GAME_ID", "TEAM_ID", "GAME_DATE")
    tired = own.join(days.withColumnRenamed("TEAM_ID", "_team"), (F.col("TEAM_ID") == F.col("_team")) & (F.col("GAME_DATE") == F.col("_day")))
    alone = tired.groupBy("GAME_ID").agg(F.count(F.lit(1)).alias("_tired"), F.max("TEAM_ID").alias("TEAM_ID")).where("_tired = 1")
    games = rated_games(team_rows).join(alone, "GAME_ID")
    won = F.count_if(F.col("winner_id") == F.col("TEAM_ID"))
    return games.groupBy("SEASON_ID", "TEAM_ID").agg(
        F.count(F.lit(1)).alias("games"), won.alias("wins"), (won / F.count(F.lit(1))).alias("win_rate")
    )


BACK_TO_BACK_FATIGUE_SQL = f"""
WITH cur AS ({CURRENT_TEAM_ROWS_SQL}), g AS ({RATED_GAMES_SQL}),
t AS (SELECT GAME_ID, TEAM_ID, EXISTS (SELECT 1 FROM cur p WHERE p.TEAM_ID = cur.TEAM_ID AND p.GAME_DATE = cur.GAME_DATE - 1) AS tired FROM cur),
one AS (SELECT GAME_ID, max(CASE WHEN tired THEN TEAM_ID END) AS TEAM_ID FROM t GROUP BY GAME_ID HAVING count(CASE WHEN tired THEN 1 END) = 1)
SELECT SEASON_ID, TEAM_ID, count(*) AS games, count(CASE WHEN winner_id = TEAM_ID THEN 1 END) AS wins,
       count(CASE WHEN winner_id = TEAM_ID THEN 1 END) / count(*) AS win_rate
FROM g JOIN one USING (GAME_ID) GROUP BY SEASON_ID, TEAM_ID
"""


def team_identity_history(team_rows: DataFrame) -> DataFrame:
    """The periods in which each franchise played under one name and abbreviation.

    A day on which a franchise has a single identity is one row before periods
    are formed, so what a franchise brings together is bounded by the calendar.
    """
    identity = F.struct("TEAM_NAME", "TEAM_ABBREVIATION")
    rows = team_rows.where("TEAM_ID IS NOT NULL AND TEAM_NAME IS NOT NULL AND TEAM_ABBREVIATION IS NOT NULL")
    games = rows.select("TEAM_ID", "GAME_DATE", "GAME_ID", identity.alias("_who"))
    days = games.groupBy("TEAM_ID", "GAME_DATE").agg(F.min("_who").alias("_who"), F.max("_who").alias("_other"), F.count(F.lit(1)).alias("games"))
    plain = days.where("_who = _other").select("TEAM_ID", "GAME_DATE", F.lit("").alias("GAME_ID"), "_who", "games")
    mixed = games.join(days.where("_who <> _other").select("TEAM_ID", "GAME_DATE"), ["TEAM_ID", "GAME_DATE"], "left_semi")
    steps = plain.union(mixed.select("TEAM_ID", "GAME_DATE", "GAME_ID", "_who", F.lit(1).cast("bigint")))
    order = Window.partitionBy("TEAM_ID").orderBy("GAME_DATE", "GAME_ID")
    begins = F.coalesce(F.col("_who") != F.lag("_who").over(order), F.lit(True)).cast("bigint")
    numbered = steps.withColumn("_begins", begins).withColumn("period", F.sum("_begins").over(order))
    periods = numbered.groupBy("TEAM_ID", "period", "_who").agg(
        F.min("GAME_DATE").alias("valid_from"), F.max("GAME_DATE").alias("_last"), F.sum("games").alias("games")
    )
    followed = F.lead("period").over(Window.partitionBy("TEAM_ID").orderBy("period")).isNotNull()
    return periods.select(
        "TEAM_ID", "period", "_who.TEAM_NAME", "_who.TEAM_ABBREVIATION", "valid_from", F.when(followed, F.col("_last")).alias("valid_to"), "games"
    )


TEAM_IDENTITY_HISTORY_SQL = f"""
WITH r AS (
  SELECT *, (TEAM_NAME, TEAM_ABBREVIATION) IS DISTINCT FROM lag((TEAM_NAME, TEAM_ABBREVIATION)) OVER w AS begins
  FROM ({CURRENT_TEAM_ROWS_SQL}) WHERE TEAM_ID IS NOT NULL AND TEAM_NAME IS NOT NULL AND TEAM_ABBREVIATION IS NOT NULL
  WINDOW w AS (PARTITION BY TEAM_ID ORDER BY GAME_DATE, GAME_ID)
),
p AS (SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY TEAM_ID ORDER BY GAME_DATE, GAME_ID) AS period FROM r),
g AS (SELECT TEAM_ID, period, TEAM_NAME, TEAM_ABBREVIATION, min(GAME_DATE) AS valid_from, max(GAME_DATE) AS last_day, count(*) AS games FROM p GROUP BY ALL)
SELECT * EXCLUDE (last_day, games), CASE WHEN lead(period) OVER (PARTITION BY TEAM_ID ORDER BY period) > 0 THEN last_day END AS valid_to, games FROM g
"""


def game_sides(team_rows: DataFrame, stats: list[str]) -> DataFrame:
    """Every rated game from both sides: SEASON_ID, GAME_ID, GAME_DATE, won, and the ``stats`` of ``own`` and ``other``."""
    line = F.struct("TEAM_ID", *stats)
    lines = team_rows.groupBy("GAME_ID").agg(
        F.max(F.when(F.col("WL") == "W", line)).alias("_winner"), F.max(F.when(F.col("WL") == "L", line)).alias("_loser")
    )
    sides = F.array(
        F.struct(F.lit(True).alias("won"), F.col("_winner").alias("own"), F.col("_loser").alias("other")),
        F.struct(F.lit(False).alias("won"), F.col("_loser").alias("own"), F.col("_winner").alias("other")),
    )
    games = rated_games(team_rows).select("SEASON_ID", "GAME_ID", "GAME_DATE")
    return games.join(lines, "GAME_ID").select("SEASON_ID", "GAME_ID", "GAME_DATE", F.inline(sides))


def team_four_factors(team_rows: DataFrame) -> DataFrame:
    """Shooting, turnovers, offensive rebounds and free throws of every team and its opponents, per season.

    Rates come from season sums; a game without a value that a rate needs is
    left out of that rate alone.
    """

    def rate(part: F.Column, whole: F.Column) -> F.Column:
        known = part.isNotNull() & whole.isNotNull()
        return F.try_divide(F.sum(F.when(known, part)).cast("double"), F.sum(F.when(known, whole)).cast("double"))

    def rates(own: str, other: str, prefix: str) -> list[F.Column]:
        def of(name: str) -> F.Column:
            return F.col(f"{own}.{name}")

        return [
            rate(of("FGM") + 0.5 * F.coalesce(of("FG3M"), F.lit(0)), of("FGA")).alias(f"{prefix}efg"),
            rate(of("TOV"), of("FGA") + 0.44 * of("FTA") + of("TOV")).alias(f"{prefix}tov_rate"),
            rate(of("OREB"), of("OREB") + F.col(f"{other}.DREB")).alias(f"{prefix}oreb_rate"),
            rate(of("FTM"), of("FGA")).alias(f"{prefix}ft_rate"),
        ]

    sides = game_sides(team_rows, ["FGM", "FG3M", "FGA", "FTM", "FTA", "TOV", "OREB", "DREB"])
    return sides.groupBy("SEASON_ID", F.col("own.TEAM_ID").alias("TEAM_ID")).agg(
        F.count(F.lit(1)).alias("games"), *rates("own", "other", ""), *rates("other", "own", "opp_")
    )


def _rates_sql(own: str, other: str, prefix: str) -> str:
    return f"""
  sum({own}.FGM + 0.5 * coalesce({own}.FG3M, 0)) FILTER (WHERE {own}.FGA IS NOT NULL)::DOUBLE
    / nullif(sum({own}.FGA) FILTER (WHERE {own}.FGM IS NOT NULL), 0) AS {prefix}efg,
  sum({own}.TOV) FILTER (WHERE {own}.FGA + {own}.FTA IS NOT NULL)::DOUBLE
    / nullif(sum({own}.FGA + 0.44 * {own}.FTA + {own}.TOV), 0) AS {prefix}tov_rate,
  sum({own}.OREB) FILTER (WHERE {other}.DREB IS NOT NULL)::DOUBLE / nullif(sum({own}.OREB + {other}.DREB), 0) AS {prefix}oreb_rate,
  sum({own}.FTM) FILTER (WHERE {own}.FGA IS NOT NULL)::DOUBLE
    / nullif(sum({own}.FGA) FILTER (WHERE {own}.FTM IS NOT NULL), 0) AS {prefix}ft_rate"""


TEAM_FOUR_FACTORS_SQL = f"""
WITH t AS ({CURRENT_TEAM_ROWS_SQL})
SELECT g.SEASON_ID, a.TEAM_ID, count(*) AS games,{_rates_sql("a", "b", "")},{_rates_sql("b", "a", "opp_")}
FROM ({RATED_GAMES_SQL}) g JOIN t a ON a.GAME_ID = g.GAME_ID JOIN t b ON b.GAME_ID = g.GAME_ID AND b.TEAM_ID <> a.TEAM_ID
GROUP BY g.SEASON_ID, a.TEAM_ID
"""
