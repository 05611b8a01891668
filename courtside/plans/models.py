"""Publish the analytical models as tables or views, in dependency order.

Models are plain DataFrame functions of the current game-log rows. The
career leaderboards, the all-round playoff runs and the seed example are
written as Parquet tables, which change together; the others are views, which
every session opens over the data landed by then.
Finals models build on each other: dates, then matchups, then the finals rows
that five questions read.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.latest import current_player_rows, current_team_rows
from courtside.operators import finals as fo
from courtside.operators import leaderboards as lb
from courtside.operators import player_form as pf
from courtside.operators import quality
from courtside.operators import team_records as tr
from courtside.session import checkpoint_root, tables_root
from courtside.sources import tables
from courtside.sources.releases import Releases


@dataclass(frozen=True)
class Model:
    name: str
    kind: str  # "table" or "view"
    depends_on: tuple[str, ...]
    build: Callable[[dict[str, DataFrame]], DataFrame]


def _seed_ids(spark: SparkSession) -> DataFrame:
    # The example seed: one id and one missing id, used to exercise the data tests.
    return spark.createDataFrame([(1,), (None,)], "id bigint")


def model_catalog(spark: SparkSession) -> list[Model]:
    """The 29 models, listed so every model comes after the models it reads."""
    stats = [("PTS", "points"), ("AST", "assists"), ("REB", "rebounds"), ("BLK", "blocks"),
             ("STL", "steals"), ("FG3M", "threes"), ("MIN", "minutes")]
    models = [
        Model(f"career_{label}_leaders", "table", ("player_rows",), lambda m, s=s: lb.career_totals(m["player_rows"], s))
        for s, label in stats
    ]
    models += [
        Model("career_triple_doubles", "table", ("player_rows",), lambda m: lb.career_triple_doubles(m["player_rows"])),
        Model("finals_dates", "view", ("team_rows",), lambda m: fo.final_dates(m["team_rows"])),
        Model("finals_matchups", "view", ("team_rows", "finals_dates"), lambda m: fo.final_matchups(m["team_rows"])),
        Model(
            "finals_player_rows",
            "view",
            ("player_rows", "team_rows", "finals_matchups"),
            lambda m: fo.finals_player_rows(m["player_rows"], m["team_rows"]),
        ),
        Model("finals_team_rows", "view", ("team_rows", "finals_matchups"), lambda m: fo.finals_team_rows(m["team_rows"])),
        Model("three_point_leaders", "view", ("player_rows",), lambda m: lb.three_point_leaders(m["player_rows"])),
        Model("five_three_games", "view", ("player_rows",), lambda m: lb.high_three_games(m["player_rows"])),
        Model("efficient_playoff_scorers", "view", ("player_rows",), lambda m: lb.efficient_scoring_games(m["player_rows"])),
        Model(
            "active_finals_veterans",
            "view",
            ("finals_player_rows", "player_rows"),
            lambda m: fo.active_finals_veterans(m["finals_player_rows"], m["player_rows"]),
        ),
        Model("finals_shot_volume", "view", ("finals_player_rows",), lambda m: fo.finals_shot_volume(m["finals_player_rows"])),
        Model("finals_podium", "view", ("finals_player_rows",), lambda m: fo.finals_podium(m["finals_player_rows"])),
        Model("finals_ppg_bos", "view", ("finals_player_rows",), lambda m: fo.finals_ppg(m["finals_player_rows"])),
        Model("finals_threes_bos", "view", ("finals_player_rows",), lambda m: fo.finals_threes(m["finals_player_rows"])),
        Model("playoff_triple_double_club", "view", ("player_rows",), lambda m: lb.playoff_triple_doubles(m["player_rows"])),
        Model("teammate_triple_doubles", "view", ("player_rows",), lambda m: pf.teammate_triple_doubles(m["player_rows"])),
        Model("rookie_playoff_points", "view", ("player_rows",), lambda m: pf.rookie_playoff_points(m["player_rows"])),
        Model("all_round_playoff_runs", "table", ("player_rows",), lambda m: lb.playoff_runs(m["player_rows"])),
        Model("period_podium", "view", ("player_rows",), lambda m: pf.period_podium(m["player_rows"])),
        Model("milestone_seasons", "view", ("player_rows",), lambda m: lb.milestone_seasons(m["player_rows"])),
        Model("opening_win_streaks", "view", ("team_rows",), lambda m: tr.opening_win_streaks(m["team_rows"])),
        Model("seed_ids", "table", (), lambda m: _seed_ids(spark)),
        Model("filter_seed", "view", ("seed_ids",), lambda m: m["seed_ids"].where(F.col("id") == 1)),
    ]
    return models


#: Key column of each model that must be unique and never NULL.
KEY_COLUMNS = {
    "career_points_leaders": "id",
    "career_assists_leaders": "id",
    "career_rebounds_leaders": "id",
    "career_blocks_leaders": "id",
    "career_steals_leaders": "id",
    "career_threes_leaders": "id",
    "career_minutes_leaders": "id",
    "career_triple_doubles": "id",
    "five_three_games": "player_id",
    "finals_threes_bos": "PLAYER_ID",
    "playoff_triple_double_club": "name",
    "finals_dates": "SEASON_ID",
    "finals_matchups": "season_id",
    "seed_ids": "id",
    "filter_seed": "id",
}


def data_tests(built: dict[str, DataFrame]) -> DataFrame:
    """Uniqueness and not-null results of every model's key column, passed or not."""
    results = [quality.key_tests(built[name], column).withColumn("model", F.lit(name)) for name, column in KEY_COLUMNS.items()]
    return reduce(DataFrame.unionByName, results).select("model", "column_name", "test", "failures", "passed")


def model_data_tests(spark: SparkSession, root: str) -> DataFrame:
    """Run the data tests on models built from the current rows, without publishing these."""
    built = {
        "player_rows": current_player_rows(tables.player_game_logs(spark, root)),
        "team_rows": current_team_rows(tables.team_game_logs(spark, root)),
    }
    for model in model_catalog(spark):
        if model.name in KEY_COLUMNS or model.name == "finals_player_rows":
            built[model.name] = model.build(built)
    return data_tests(built)


def _place(spark: SparkSession, root: str, location: str | None) -> str:
    return location or f"{tables_root(spark, root)}/models"


def open_models(spark: SparkSession, root: str, location: str | None = None) -> dict[str, DataFrame]:
    """Register every published model as a temporary view of this session, and return them by name.

    Tables are those of the latest release. Views are plans over what is landed
    now, so a session sees newly landed rows once it opens the models again.
    """
    _, tables_now = Releases(spark, _place(spark, root, location)).latest()
    built = {
        "player_rows": current_player_rows(tables.player_game_logs(spark, root)),
        "team_rows": current_team_rows(tables.team_game_logs(spark, root)),
    }
    for model in model_catalog(spark):
        if model.kind == "view":
            found = model.build(built)
        elif model.name in tables_now:
            found = spark.read.parquet(tables_now[model.name].folder)
        else:
            raise LookupError(f"table {model.name} has not been published")
        found.createOrReplaceTempView(model.name)
        built[model.name] = spark.table(model.name)
    return built


def publish(spark: SparkSession, root: str, location: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Build and publish every model; returns (manifest, results of the data tests).

    All tables are written first and become current together, in one release.
    """
    checkpoint_root(spark)
    release = Releases(spark, _place(spark, root, location))
    # Current rows feed every model; they are cached until the tests are done.
    player_rows = current_player_rows(tables.player_game_logs(spark, root)).persist()
    team_rows = current_team_rows(tables.team_game_logs(spark, root)).persist()
    built: dict[str, DataFrame] = {"player_rows": player_rows, "team_rows": team_rows}
    catalog = model_catalog(spark)
    for model in catalog:
        missing = [d for d in model.depends_on if d not in built]
        if missing:
            raise ValueError(f"model {model.name} is listed before {missing}")
        built[model.name] = model.build(built)
        if model.kind == "table":
            release.write(model.name, built[model.name])
    release.publish()
    checks = data_tests(open_models(spark, root, location)).checkpoint()
    player_rows.unpersist()
    team_rows.unpersist()
    _, tables_now = release.latest()
    manifest = [
        (order, m.name, m.kind, ",".join(m.depends_on), tables_now[m.name].folder if m.kind == "table" else None)
        for order, m in enumerate(catalog, start=1)
    ]
    manifest_df = spark.createDataFrame(
        manifest, "build_order int, model string, kind string, depends_on string, location string"
    )
    return manifest_df, checks


def publish_models(spark: SparkSession, root: str) -> DataFrame:
    """Publish all 29 models; returns the manifest in build order."""
    manifest, _ = publish(spark, root)
    return manifest
