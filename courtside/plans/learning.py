"""Learning jobs: game outcome prediction and player archetypes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.functions.latest import current_player_rows, current_team_rows
from courtside.operators import learning
from courtside.sources import tables


def game_outcome_model(spark: SparkSession, root: str, holdout_seasons: int = 3) -> DataFrame:
    """Held-out season scores of a model predicting the winner from both teams' records."""
    rows = current_team_rows(tables.team_game_logs(spark, root))
    return learning.game_outcome_model(rows, holdout_seasons).scores


def player_archetype_clusters(spark: SparkSession, root: str, k: int = 6) -> DataFrame:
    """Playing-style archetype of every qualifying player season."""
    rows = current_player_rows(tables.player_game_logs(spark, root))
    result = learning.player_archetypes(rows, tables.player_detail_logs(spark, root), k)
    return result.assignments.drop("scaled")
