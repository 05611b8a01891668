"""Finals: the series is found from each season's last playoff date.

No column marks a finals game. The last playoff date of a season is its final
game; the team rows on that date name the winner and the loser; the finals
rows are that season's playoff rows whose MATCHUP is one of the four spellings
of the pairing.

There is one matchup per season, so the expanded matchup keys are bounded by
the (fixed) number of seasons and are broadcast to the join; the player or
team rows are never shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.latest import CURRENT_PLAYER_ROWS_SQL, CURRENT_TEAM_ROWS_SQL
from courtside.functions.ranking import top_n
from courtside.functions.seasons import PLAYOFFS, season_id_label
from courtside.operators.podium import podium, podium_sql
from courtside.schemas import PLAYER_GAMES, TEAM_GAMES, column_names
from courtside.session import checkpoint_root

FINALS_PODIUM_STATS = ("PTS", "AST", "REB", "BLK", "STL", "FGM", "FG3M", "FTM")


def _date_summary(team_rows: DataFrame) -> DataFrame:
    """One row per (date, season id, playoff flag) with the largest W and L abbreviations.

    Both the final dates and the matchups derive from this summary, so the
    team rows are read once; its size is bounded by the calendar.
    """
    return team_rows.groupBy(
        "GAME_DATE", "SEASON_ID", (F.col("_SEASON_TYPE") == PLAYOFFS).alias("_playoffs")
    ).agg(
        F.max(F.when(F.col("WL") == "W", F.col("TEAM_ABBREVIATION"))).alias("_w"),
        F.max(F.when(F.col("WL") == "L", F.col("TEAM_ABBREVIATION"))).alias("_l"),
    )


def _final_dates_of(summary: DataFrame) -> DataFrame:
    return summary.where(F.col("_playoffs")).groupBy("SEASON_ID").agg(F.max("GAME_DATE").alias("final_game_date"))


def final_dates(team_rows: DataFrame) -> DataFrame:
    """Last playoff game date per season -> SEASON_ID, final_game_date."""
    return _final_dates_of(_date_summary(team_rows)).orderBy("SEASON_ID")


def _final_matchups_by_date(team_rows: DataFrame) -> DataFrame:
    # The summary (one row per date and season) feeds two branches; checkpointing
    # it makes the team rows be read and deduplicated once.
    checkpoint_root(team_rows.sparkSession)
    summary = _date_summary(team_rows).checkpoint(eager=True)
    dates = _final_dates_of(summary).select(F.col("final_game_date").alias("GAME_DATE")).distinct()
    on_dates = summary.join(F.broadcast(dates), "GAME_DATE", "left_semi")
    return on_dates.groupBy("GAME_DATE").agg(
        F.max("SEASON_ID").alias("season_id"),
        F.coalesce(F.max("_w"), F.lit("")).alias("winner"),
        F.coalesce(F.max("_l"), F.lit("")).alias("loser"),
    )


def final_matchups(team_rows: DataFrame) -> DataFrame:
    """Winner and loser from the team rows on each final date -> season_id, winner, loser.

    With several games on one date, winner and loser may come from different games.
    """
    return _final_matchups_by_date(team_rows).select("season_id", "winner", "loser").orderBy("season_id")


def _spellings(w: Column, l: Column) -> Column:
    return F.array_distinct(
        F.array(
            F.concat(w, F.lit(" vs. "), l),
            F.concat(w, F.lit(" @ "), l),
            F.concat(l, F.lit(" vs. "), w),
            F.concat(l, F.lit(" @ "), w),
        )
    )


def _matchup_keys(matchups: DataFrame) -> DataFrame:
    """One row per (matchup, spelling): _m_date identifies the matchup row."""
    return matchups.select(
        F.col("GAME_DATE").alias("_m_date"),
        F.col("season_id").alias("_m_season"),
        F.col("winner").alias("_m_winner"),
        F.col("loser").alias("_m_loser"),
        F.explode(_spellings(F.col("winner"), F.col("loser"))).alias("_m_spelling"),
    )


def _finals_rows(rows: DataFrame, matchups_by_date: DataFrame, out_cols: list[str], keep_matchup: bool) -> DataFrame:
    keys = F.broadcast(_matchup_keys(matchups_by_date))
    playoffs = rows.where(F.col("_SEASON_TYPE") == PLAYOFFS)
    matched = playoffs.join(
        keys,
        (playoffs["SEASON_ID"] == keys["_m_season"]) & (playoffs["MATCHUP"] == keys["_m_spelling"]),
        "inner",
    ).select(*out_cols, "_m_date", "_m_season", "_m_winner", "_m_loser")
    # A matchup without any row still yields one all-NULL row, as a left join would.
    seen = matched.select("_m_date").distinct()
    unmatched = matchups_by_date.join(
        F.broadcast(seen), matchups_by_date["GAME_DATE"] == seen["_m_date"], "left_anti"
    )
    schema = {f.name: f.dataType for f in rows.schema.fields}
    nulls = unmatched.select(
        *[F.lit(None).cast(schema[c]).alias(c) for c in out_cols],
        F.col("GAME_DATE").alias("_m_date"),
        F.col("season_id").alias("_m_season"),
        F.col("winner").alias("_m_winner"),
        F.col("loser").alias("_m_loser"),
    )
    both = matched.unionByName(nulls)
    return both if keep_matchup else both.drop("_m_date", "_m_season", "_m_winner", "_m_loser")


def finals_player_rows(player_rows: DataFrame, team_rows: DataFrame) -> DataFrame:
    """Every player row of every finals series (33 game-log columns), newest season first."""
    rows = _finals_rows(player_rows, _final_matchups_by_date(team_rows), column_names(PLAYER_GAMES), False)
    return rows.orderBy(F.col("SEASON_ID").desc_nulls_last())


def finals_team_rows(team_rows: DataFrame) -> DataFrame:
    """Every team row of every finals series (30 team columns), newest season first."""
    rows = _finals_rows(team_rows, _final_matchups_by_date(team_rows), column_names(TEAM_GAMES), False)
    return rows.orderBy(F.col("SEASON_ID").desc_nulls_last())


def finals_series_summary(team_rows: DataFrame) -> DataFrame:
    """Per finals matchup: games played and games won by each finalist."""
    matchups = _final_matchups_by_date(team_rows).where((F.col("winner") != "") & (F.col("loser") != ""))
    rows = _finals_rows(team_rows, matchups, ["GAME_ID", "TEAM_ABBREVIATION", "WL"], True)
    per = rows.groupBy("_m_date", "_m_season", "_m_winner", "_m_loser").agg(
        F.count_distinct("GAME_ID").cast("bigint").alias("games"),
        F.count_if((F.col("TEAM_ABBREVIATION") == F.col("_m_winner")) & (F.col("WL") == "W")).cast("bigint").alias("winner_wins"),
        F.count_if((F.col("TEAM_ABBREVIATION") == F.col("_m_loser")) & (F.col("WL") == "W")).cast("bigint").alias("loser_wins"),
    )
    return per.select(
        F.col("_m_season").alias("season_id"),
        F.col("_m_winner").alias("winner"),
        F.col("_m_loser").alias("loser"),
        "games",
        "winner_wins",
        "loser_wins",
    ).orderBy("season_id")


def active_finals_veterans(
    finals_rows: DataFrame, player_rows: DataFrame, season_id: str = "22024", games: int = 10
) -> DataFrame:
    """Finals veterans (``games``+ finals games) whose name appears in ``season_id``."""
    per = finals_rows.groupBy("PLAYER_ID").agg(
        F.max("PLAYER_NAME").alias("name"), F.count_if(F.col("MIN") > 0).cast("bigint").alias("games")
    )
    names = (
        player_rows.where((F.col("SEASON_ID") == season_id) & F.col("PLAYER_ID").isNotNull())
        .select(F.col("PLAYER_NAME").alias("_name"))
        .distinct()
    )
    vets = per.where(F.col("games") >= games)
    kept = vets.join(names, vets["name"] == names["_name"], "left_semi")
    return kept.select("name", "games").distinct().orderBy(F.col("games").desc(), "name")


def finals_shot_volume(finals_rows: DataFrame, attempts: int = 150) -> DataFrame:
    """Finals series in which a player took at least ``attempts`` field-goal attempts."""
    per = finals_rows.groupBy("PLAYER_ID", "SEASON_ID").agg(
        F.max("PLAYER_NAME").alias("name"),
        F.sum("FGA").cast("bigint").alias("total_fga"),
        F.count_if(F.col("MIN") > 0).cast("bigint").alias("games"),
    )
    return (
        per.where(F.col("total_fga") >= attempts)
        .select(season_id_label("SEASON_ID").alias("season"), "name", "total_fga", "games")
        .orderBy(F.col("total_fga").desc(), "season", "name")
    )


def finals_podium(finals_rows: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` finals names for eight statistics in one row (missing places: '' and 0)."""
    return podium(
        finals_rows, "PLAYER_NAME", FINALS_PODIUM_STATS, "top{place}_{stat}", "{stat}{place}", k, "", 0
    )


def finals_ppg(finals_rows: DataFrame, team: str = "BOS", n: int = 15) -> DataFrame:
    """Top ``n`` finals scorers per game of one team."""
    per = (
        finals_rows.where(F.col("TEAM_ABBREVIATION") == team)
        .groupBy("PLAYER_ID")
        .agg(
            F.max("PLAYER_NAME").alias("name"),
            F.sum("PTS").alias("_pts"),
            F.count_if(F.col("MIN") > 0).alias("_games"),
        )
    )
    ppg = F.when(
        F.col("_games") > 0,
        F.floor((F.col("_pts") * 200 + F.col("_games")) / (F.col("_games") * 2)) / 100.0,
    )
    per = per.withColumn("ppg", ppg.cast("double"))
    return top_n(per, n, F.col("ppg").desc_nulls_last(), F.col("PLAYER_ID").asc_nulls_last()).select("name", "ppg")


def finals_threes(finals_rows: DataFrame, team: str = "BOS") -> DataFrame:
    """Made threes of one team's players over all its finals appearances."""
    return (
        finals_rows.where(F.col("TEAM_ABBREVIATION") == team)
        .groupBy("PLAYER_ID")
        .agg(F.max("PLAYER_NAME").alias("player_name"), F.sum("FG3M").cast("bigint").alias("total_fg3m"))
        .orderBy(F.col("total_fg3m").desc_nulls_last(), "PLAYER_ID")
    )


# Expected results as DuckDB SQL over the landed tables.

_FINALS_CTE = f"""
cur_t AS ({CURRENT_TEAM_ROWS_SQL}),
fd AS (SELECT SEASON_ID, max(GAME_DATE) AS final_game_date FROM cur_t
       WHERE _SEASON_TYPE = 'Playoffs' GROUP BY SEASON_ID),
fm AS (SELECT GAME_DATE AS d, max(SEASON_ID) AS season_id,
              coalesce(max(CASE WHEN WL = 'W' THEN TEAM_ABBREVIATION END), '') AS winner,
              coalesce(max(CASE WHEN WL = 'L' THEN TEAM_ABBREVIATION END), '') AS loser
       FROM cur_t WHERE GAME_DATE IN (SELECT final_game_date FROM fd) GROUP BY GAME_DATE)
"""


FINALS_DATES_SQL = f"WITH {_FINALS_CTE} SELECT * FROM fd ORDER BY SEASON_ID"
FINALS_MATCHUPS_SQL = f"WITH {_FINALS_CTE} SELECT season_id, winner, loser FROM fm ORDER BY season_id"
# The questions below read the finals player rows as a table of that name.
_FINALS_PLAYER_CTE = f"cur_p AS ({CURRENT_PLAYER_ROWS_SQL}), fp AS (SELECT * FROM finals_player_rows)"

ACTIVE_FINALS_VETERANS_SQL = f"""WITH {_FINALS_PLAYER_CTE},
g AS (SELECT PLAYER_ID, max(PLAYER_NAME) AS name, CAST(count(CASE WHEN MIN > 0 THEN 1 END) AS BIGINT) AS games
      FROM fp GROUP BY PLAYER_ID)
SELECT DISTINCT name, games FROM g
WHERE games >= 10 AND name IN (SELECT PLAYER_NAME FROM cur_p WHERE SEASON_ID = '22024' AND PLAYER_ID IS NOT NULL)
"""

FINALS_SHOT_VOLUME_SQL = f"""WITH {_FINALS_PLAYER_CTE},
g AS (SELECT PLAYER_ID, SEASON_ID, max(PLAYER_NAME) AS name, CAST(sum(FGA) AS BIGINT) AS total_fga,
             CAST(count(CASE WHEN MIN > 0 THEN 1 END) AS BIGINT) AS games
      FROM fp GROUP BY PLAYER_ID, SEASON_ID)
SELECT CAST(CAST(substr(SEASON_ID, 2) AS BIGINT) AS VARCHAR) || '-' ||
       lpad(CAST((CAST(substr(SEASON_ID, 2) AS BIGINT) + 1) % 100 AS VARCHAR), 2, '0') AS season,
       name, total_fga, games
FROM g WHERE total_fga >= 150
"""

FINALS_PPG_BOS_SQL = f"""WITH {_FINALS_PLAYER_CTE},
g AS (SELECT PLAYER_ID, max(PLAYER_NAME) AS name, sum(PTS) AS pts, count(CASE WHEN MIN > 0 THEN 1 END) AS games
      FROM fp WHERE TEAM_ABBREVIATION = 'BOS' GROUP BY PLAYER_ID)
SELECT name, CASE WHEN games > 0 THEN CAST((200 * pts + games) // (2 * games) AS DOUBLE) / 100.0 END AS ppg
FROM g ORDER BY ppg DESC NULLS LAST, PLAYER_ID ASC NULLS LAST LIMIT 15
"""

FINALS_THREES_BOS_SQL = f"""WITH {_FINALS_PLAYER_CTE}
SELECT PLAYER_ID, max(PLAYER_NAME) AS player_name, CAST(sum(FG3M) AS BIGINT) AS total_fg3m
FROM fp WHERE TEAM_ABBREVIATION = 'BOS' GROUP BY PLAYER_ID
"""

FINALS_PODIUM_SQL = (
    f"WITH {_FINALS_PLAYER_CTE}, "
    + podium_sql(
        "fp",
        "PLAYER_NAME",
        FINALS_PODIUM_STATS,
        lambda s, i: f"top{i}_{s.lower()}",
        lambda s, i: f"{s.lower()}{i}",
        "''",
        "0",
    )
)
