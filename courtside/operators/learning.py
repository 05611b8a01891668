"""Learned models with Spark ML: game outcome prediction and player archetypes.

Both train and score distributed: feature rows are built with DataFrame
operations (partial aggregates and windows bounded by the calendar), and the
estimators (logistic regression, k-means) run as Spark jobs over them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.seasons import REGULAR_SEASON, season_id_year
from courtside.operators.team_records import rated_games
from courtside.session import checkpoint_root

OUTCOME_FEATURES = ("home_pct", "away_pct", "pct_diff", "home_played", "away_played")


def records_entering_day(team_rows: DataFrame) -> DataFrame:
    """Each team's season wins and losses before each of its game dates (regular season).

    Counts are summed per (season, team, date) first, so the running window
    runs over a team's dates (bounded by the calendar), never over raw rows.
    """
    reg = team_rows.where((F.col("_SEASON_TYPE") == REGULAR_SEASON) & F.col("WL").isin("W", "L"))
    daily = reg.groupBy("SEASON_ID", "TEAM_ID", "GAME_DATE").agg(
        F.count_if(F.col("WL") == "W").alias("_w"), F.count_if(F.col("WL") == "L").alias("_l")
    )
    w = Window.partitionBy("SEASON_ID", "TEAM_ID").orderBy("GAME_DATE").rowsBetween(Window.unboundedPreceding, -1)
    return daily.select(
        "SEASON_ID",
        "TEAM_ID",
        "GAME_DATE",
        F.coalesce(F.sum("_w").over(w), F.lit(0)).alias("wins_before"),
        F.coalesce(F.sum("_l").over(w), F.lit(0)).alias("losses_before"),
    )


def outcome_features(team_rows: DataFrame) -> DataFrame:
    """One row per rated regular-season game with a home side: both records entering the day."""
    games = rated_games(team_rows).where(F.col("_SEASON_TYPE") == REGULAR_SEASON)
    home = (
        team_rows.where(F.col("MATCHUP").contains(" vs. "))
        .groupBy("GAME_ID")
        .agg(F.count(F.lit(1)).alias("_homes"), F.max("TEAM_ID").alias("home_id"))
        .where(F.col("_homes") == 1)
        .drop("_homes")
    )
    g = games.join(home, "GAME_ID", "inner").withColumn(
        "away_id", F.when(F.col("winner_id") == F.col("home_id"), F.col("loser_id")).otherwise(F.col("winner_id"))
    ).where(F.col("home_id").isin(F.col("winner_id"), F.col("loser_id")))
    rec = records_entering_day(team_rows)

    def side(prefix: str) -> DataFrame:
        return rec.select(
            F.col("SEASON_ID").alias(f"_{prefix}_s"),
            F.col("TEAM_ID").alias(f"_{prefix}_t"),
            F.col("GAME_DATE").alias(f"_{prefix}_d"),
            F.col("wins_before").alias(f"{prefix}_wins"),
            F.col("losses_before").alias(f"{prefix}_losses"),
        )

    h, a = side("home"), side("away")
    g = g.join(h, (g["SEASON_ID"] == h["_home_s"]) & (g["home_id"] == h["_home_t"]) & (g["GAME_DATE"] == h["_home_d"]), "left")
    g = g.join(a, (g["SEASON_ID"] == a["_away_s"]) & (g["away_id"] == a["_away_t"]) & (g["GAME_DATE"] == a["_away_d"]), "left")

    def pct(prefix: str) -> F.Column:
        wins, losses = F.coalesce(F.col(f"{prefix}_wins"), F.lit(0)), F.coalesce(F.col(f"{prefix}_losses"), F.lit(0))
        return F.when(wins + losses > 0, wins / (wins + losses)).otherwise(F.lit(0.5))

    def played(prefix: str) -> F.Column:
        return (F.coalesce(F.col(f"{prefix}_wins"), F.lit(0)) + F.coalesce(F.col(f"{prefix}_losses"), F.lit(0))).cast("double")

    return g.select(
        "GAME_ID",
        "GAME_DATE",
        "SEASON_ID",
        season_id_year("SEASON_ID").alias("start_year"),
        "home_id",
        "away_id",
        pct("home").alias("home_pct"),
        pct("away").alias("away_pct"),
        (pct("home") - pct("away")).alias("pct_diff"),
        played("home").alias("home_played"),
        played("away").alias("away_played"),
        (F.col("winner_id") == F.col("home_id")).cast("double").alias("label"),
    )


@dataclass
class OutcomeModel:
    model: PipelineModel
    predictions: DataFrame
    scores: DataFrame


def game_outcome_model(team_rows: DataFrame, holdout_seasons: int = 3, seed: int = 7) -> OutcomeModel:
    """Train on all but the last ``holdout_seasons`` seasons; score each held-out season.

    Scores per held-out season: games, accuracy, log loss, Brier score and the
    accuracy of always picking the home team, for comparison.
    """
    # The fit iterates over the training rows; keep them cached so each
    # iteration does not recompute the feature pipeline.
    checkpoint_root(team_rows.sparkSession)
    feats = outcome_features(team_rows).persist()
    last = feats.agg(F.max("start_year")).first()[0]
    cutoff = (last or 0) - holdout_seasons + 1
    train, test = feats.where(F.col("start_year") < cutoff), feats.where(F.col("start_year") >= cutoff)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(OUTCOME_FEATURES), outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(train)
    pred = model.transform(test).withColumn("p_home", vector_to_array("probability")[1]).checkpoint(eager=True)
    feats.unpersist()
    p = F.least(F.greatest(F.col("p_home"), F.lit(1e-15)), F.lit(1 - 1e-15))
    scores = pred.groupBy("SEASON_ID").agg(
        F.count(F.lit(1)).cast("bigint").alias("games"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg(-(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))).alias("log_loss"),
        F.avg((F.col("p_home") - F.col("label")) ** 2).alias("brier"),
        F.avg(F.col("label")).alias("home_baseline_accuracy"),
    )
    predictions = pred.select("GAME_ID", "GAME_DATE", "SEASON_ID", "home_id", "away_id", "p_home", "label")
    return OutcomeModel(model, predictions, scores)


ARCHETYPE_STATS = ("PTS", "REB", "AST", "STL", "BLK", "FG3M")
ARCHETYPE_NAMES = {
    "PTS": "scorer",
    "REB": "rebounder",
    "AST": "playmaker",
    "STL": "perimeter defender",
    "BLK": "rim protector",
    "FG3M": "shooter",
}


def season_style(rows: DataFrame, details: DataFrame) -> DataFrame:
    """Per regular player season with any minutes: per-36 rates and the double-double share.

    The double-double share comes from the detail logs (seasons they cover; NULL otherwise).
    """
    played = rows.where((F.col("_SEASON_TYPE") == REGULAR_SEASON) & (F.col("MIN") > 0))
    agg = played.groupBy("PLAYER_ID", "SEASON_ID").agg(
        F.max("PLAYER_NAME").alias("name"),
        F.sum("MIN").alias("minutes"),
        *[F.sum(F.coalesce(F.col(s), F.lit(0))).alias(f"_{s}") for s in ARCHETYPE_STATS],
    )
    rates = agg.select(
        "PLAYER_ID",
        "SEASON_ID",
        "name",
        F.col("minutes").cast("bigint").alias("minutes"),
        *[(F.col(f"_{s}") * 36.0 / F.col("minutes")).alias(f"{s.lower()}36") for s in ARCHETYPE_STATS],
    )
    dd = (
        details.where(F.col("season_type") == REGULAR_SEASON)
        .dropDuplicates(["GAME_ID", "PLAYER_ID"])
        .groupBy(F.col("PLAYER_ID").alias("_pid"), F.col("SEASON_ID").alias("_sid"))
        .agg(F.avg(F.col("DD2").cast("double")).alias("dd2_rate"))
    )
    joined = rates.join(dd, (rates["PLAYER_ID"] == dd["_pid"]) & (rates["SEASON_ID"] == dd["_sid"]), "left")
    return joined.drop("_pid", "_sid")


@dataclass
class Archetypes:
    model: PipelineModel | None
    assignments: DataFrame
    centers: list


def player_archetypes(
    rows: DataFrame, details: DataFrame, k: int = 6, seed: int = 42, min_minutes: int = 100
) -> Archetypes:
    """Cluster player seasons by standardized per-36 rates and name each cluster by its strongest rate.

    Rates over few minutes are noisy, so the clusters are fitted on seasons of
    at least ``min_minutes``; every season with minutes is then given its
    nearest one. Without any season to fit on the result is empty.
    """
    # k-means makes one pass per iteration; the cached rows keep the
    # aggregation from being recomputed each time.
    checkpoint_root(rows.sparkSession)
    style = season_style(rows, details).persist()
    cols = [f"{s.lower()}36" for s in ARCHETYPE_STATS]
    steady = style.where(F.col("minutes") >= min_minutes)
    if steady.isEmpty():
        empty = style.select(
            "PLAYER_ID", "SEASON_ID", "name", "minutes", *cols, "dd2_rate",
            F.lit(None).cast("bigint").alias("cluster"), F.lit(None).cast("string").alias("archetype"),
            F.lit(None).cast("array<double>").alias("scaled"),
        )
        style.unpersist()
        return Archetypes(None, empty, [])
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=50),
        ]
    )
    model = pipeline.fit(steady)
    centers = [list(map(float, c)) for c in model.stages[-1].clusterCenters()]
    names = []
    for c in centers:
        best = max(range(len(cols)), key=lambda i: c[i])
        names.append(ARCHETYPE_NAMES[ARCHETYPE_STATS[best]] if c[best] > 0 else "role player")
    label = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("cluster") + 1)
    out = model.transform(style).select(
        "PLAYER_ID", "SEASON_ID", "name", "minutes", *cols, "dd2_rate",
        F.col("cluster").cast("bigint").alias("cluster"), label.alias("archetype"),
        vector_to_array("features").alias("scaled"),
    ).checkpoint(eager=True)
    style.unpersist()
    return Archetypes(model, out, centers)


# Expected results as DuckDB SQL: the records entering each game day.
RECORDS_ENTERING_DAY_SQL = """
WITH cur AS (SELECT * FROM team_game_logs
             QUALIFY row_number() OVER (PARTITION BY GAME_ID, TEAM_ID ORDER BY _FETCHED_AT DESC) = 1),
r AS (SELECT * FROM cur WHERE _SEASON_TYPE = 'Regular Season' AND WL IN ('W', 'L')),
d AS (SELECT DISTINCT SEASON_ID, TEAM_ID, GAME_DATE FROM r)
SELECT d.SEASON_ID, d.TEAM_ID, d.GAME_DATE,
       CAST((SELECT count(*) FROM r WHERE r.SEASON_ID IS NOT DISTINCT FROM d.SEASON_ID AND r.TEAM_ID IS NOT DISTINCT FROM d.TEAM_ID
              AND r.GAME_DATE < d.GAME_DATE AND r.WL = 'W') AS BIGINT) AS wins_before,
       CAST((SELECT count(*) FROM r WHERE r.SEASON_ID IS NOT DISTINCT FROM d.SEASON_ID AND r.TEAM_ID IS NOT DISTINCT FROM d.TEAM_ID
              AND r.GAME_DATE < d.GAME_DATE AND r.WL = 'L') AS BIGINT) AS losses_before
FROM d
"""
