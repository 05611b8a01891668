"""Adjusted plus-minus: what a player adds to the margin, given teammates and opponents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.seasons import REGULAR_SEASON
from courtside.operators.ridge import ridge

GAME_MINUTES = 48


def adjusted_player_ratings(rows: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Rating of every player in every regular season from the margins of the games they played.

    A game's margin is explained by the ratings of both line-ups, each player
    weighted by the share of the game played. ``penalty`` draws ratings
    towards 0. Games whose rows name other than two teams are left out.
    """
    used = rows.where((F.col("_SEASON_TYPE") == REGULAR_SEASON) & (F.col("MIN") > 0)).dropna(
        subset=["PLAYER_ID", "TEAM_ID", "SEASON_ID", "PTS"]
    )
    game = ["SEASON_ID", "GAME_ID"]
    sides = used.groupBy(*game, "TEAM_ID").agg(F.sum("PTS").alias("points"))
    games = (
        sides.groupBy(*game)
        .agg(
            F.count(F.lit(1)).alias("teams"),
            F.min("TEAM_ID").alias("home"),
            (F.min_by("points", "TEAM_ID") - F.max_by("points", "TEAM_ID")).alias("target"),
        )
        .where("teams = 2")
    )
    share = F.col("MIN") / GAME_MINUTES
    played = used.join(games, game).select(
        F.col("SEASON_ID").alias("group"),
        F.col("GAME_ID").alias("row"),
        F.col("PLAYER_ID").alias("column"),
        F.when(F.col("TEAM_ID") == F.col("home"), share).otherwise(-share).alias("value"),
        "MIN",
    )
    targets = games.select(F.col("SEASON_ID").alias("group"), F.col("GAME_ID").alias("row"), "target")
    totals = played.groupBy("group", "column").agg(F.count(F.lit(1)).alias("games"), F.sum("MIN").alias("minutes"))
    return ridge(played, targets, penalty).join(totals, ["group", "column"]).select(
        F.col("group").alias("SEASON_ID"), F.col("column").alias("PLAYER_ID"), F.col("weight").alias("rating"), "games", "minutes"
    )
