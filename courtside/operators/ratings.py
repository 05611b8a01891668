"""Team strength ratings: Elo over the whole history and the simple rating system per season.

Elo is a strict sequential fold: every game updates the ratings the next one
uses. The rated games are cut into chunks of consecutive dates (each at most
``max_games`` games); chunks run one after another, each as a single
``mapInPandas`` task, and only the ratings of the (fixed, small) franchise
list pass from one chunk to the next. No task ever holds more than one chunk.

The simple rating system solves r_t = mean margin_t + mean of r over t's
opponents. The games are first aggregated in Spark to one row per (season,
team, opponent), so each season's solve sees at most teams x teams rows.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.functions.seasons import REGULAR_SEASON
from courtside.operators.team_records import rated_games

# The per-season solver and the Elo fold run in Python workers; ship this
# module's functions by value so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ELO_START = 1500.0
ELO_K = 20.0
ELO_SCALE = 400.0

_ELO_OUT = T.StructType(
    [
        T.StructField("TEAM_ID", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("games", T.LongType()),
        T.StructField("peak", T.DoubleType()),
    ]
)


def _elo_fold(start: dict[int, float], k: float, scale: float):
    def fold(batches):
        games = pd.concat(list(batches), ignore_index=True)
        if games.empty:
            return
        games = games.sort_values(["GAME_DATE", "GAME_ID"], kind="mergesort")
        rating = dict(start)
        played: dict[int, int] = {}
        peak: dict[int, float] = {}
        for w, l in zip(games["winner_id"].to_numpy(), games["loser_id"].to_numpy()):
            w, l = int(w), int(l)
            rw, rl = rating.get(w, ELO_START), rating.get(l, ELO_START)
            expected = 1.0 / (1.0 + 10.0 ** ((rl - rw) / scale))
            delta = k * (1.0 - expected)
            rating[w], rating[l] = rw + delta, rl - delta
            for team in (w, l):
                played[team] = played.get(team, 0) + 1
                peak[team] = max(peak.get(team, -np.inf), rating[team])
        yield pd.DataFrame(
            {
                "TEAM_ID": list(played),
                "rating": [rating[t] for t in played],
                "games": [played[t] for t in played],
                "peak": [peak[t] for t in played],
            }
        )

    return fold


def _chunks(date_counts: list[tuple], max_games: int) -> list[tuple]:
    """Consecutive date ranges holding at most ``max_games`` games (a single date may exceed it)."""
    out, start, total = [], None, 0
    for day, n in date_counts:
        if start is not None and total + n > max_games:
            out.append((start, prev))
            start, total = None, 0
        if start is None:
            start = day
        total += n
        prev = day
    if start is not None:
        out.append((start, prev))
    return out


def elo_ratings(team_rows: DataFrame, k: float = ELO_K, scale: float = ELO_SCALE, max_games: int = 2_000_000) -> DataFrame:
    """Elo rating of every franchise after its last rated game, with games played and peak rating."""
    spark = team_rows.sparkSession
    games = rated_games(team_rows).select("GAME_ID", "GAME_DATE", "winner_id", "loser_id")
    # One row per game date: bounded by the calendar, not by the data size.
    per_date = sorted(
        (r.GAME_DATE, r.n) for r in games.groupBy("GAME_DATE").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    ratings: dict[int, float] = {}
    played: dict[int, int] = {}
    peak: dict[int, float] = {}
    for lo, hi in _chunks(per_date, max_games):
        chunk = games.where(F.col("GAME_DATE").between(F.lit(lo), F.lit(hi))).repartition(1)
        summary = chunk.mapInPandas(_elo_fold(ratings, k, scale), _ELO_OUT).collect()
        for r in summary:
            ratings[r.TEAM_ID] = r.rating
            played[r.TEAM_ID] = played.get(r.TEAM_ID, 0) + r.games
            peak[r.TEAM_ID] = max(peak.get(r.TEAM_ID, -np.inf), r.peak)
    rows = [(t, float(ratings[t]), int(played[t]), float(peak[t])) for t in sorted(played)]
    return spark.createDataFrame(rows, _ELO_OUT)


_SRS_OUT = T.StructType(
    [
        T.StructField("SEASON_ID", T.StringType()),
        T.StructField("TEAM_ID", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("avg_margin", T.DoubleType()),
        T.StructField("games", T.LongType()),
    ]
)


def _components(links: np.ndarray) -> np.ndarray:
    label = -np.ones(len(links), dtype=int)
    for seed in range(len(links)):
        if label[seed] >= 0:
            continue
        label[seed] = seed
        stack = [seed]
        while stack:
            cur = stack.pop()
            for nxt in np.nonzero(links[cur])[0]:
                if label[nxt] < 0:
                    label[nxt] = seed
                    stack.append(nxt)
    return label


def _solve_season(pdf: pd.DataFrame) -> pd.DataFrame:
    """Solve one season: rows are (team, opp, games met, terms used, margin sum)."""
    teams = np.array(sorted(set(pdf["team"]) | set(pdf["opp"])), dtype=np.int64)
    index = {t: i for i, t in enumerate(teams)}
    size = len(teams)
    met = np.zeros((size, size))
    used = np.zeros((size, size))
    margin = np.zeros(size)
    for t, o, n, u, m in zip(pdf["team"], pdf["opp"], pdf["met"], pdf["used"], pdf["margin"]):
        met[index[t], index[o]] += n
        used[index[t], index[o]] += u
        margin[index[t]] += 0 if pd.isna(m) else m
    terms = used.sum(axis=1)
    has = terms > 0
    # One equation per team with a usable game: r_t - mean(r_opp) = mean margin_t.
    system = np.eye(size)[has] - used[has] / terms[has][:, None]
    avg = np.where(has, margin / np.where(has, terms, 1), np.nan)
    label = _components((met + met.T) > 0)
    constraints = np.array([(label == g).astype(float) for g in np.unique(label)])
    a = np.vstack([system, constraints])
    b = np.concatenate([avg[has], np.zeros(len(constraints))])
    solution, *_ = np.linalg.lstsq(a, b, rcond=None)
    return pd.DataFrame(
        {
            "SEASON_ID": pdf["SEASON_ID"].iloc[0],
            "TEAM_ID": teams,
            "rating": solution,
            "avg_margin": avg,
            "games": terms.astype(np.int64),
        }
    )


def simple_rating_system(team_rows: DataFrame) -> DataFrame:
    """Per regular season, every team's rating: mean margin plus the mean rating of its opponents.

    A team row with a NULL margin is skipped as a term of its team's equation;
    the game still links the two teams into one group.
    """
    games = rated_games(team_rows).where(F.col("_SEASON_TYPE") == REGULAR_SEASON)
    sides = games.select(
        "SEASON_ID",
        F.explode(
            F.array(
                F.struct(F.col("winner_id").alias("team"), F.col("loser_id").alias("opp"), F.col("winner_margin").alias("m")),
                F.struct(F.col("loser_id").alias("team"), F.col("winner_id").alias("opp"), F.col("loser_margin").alias("m")),
            )
        ).alias("s"),
    )
    pairs = sides.groupBy("SEASON_ID", F.col("s.team").alias("team"), F.col("s.opp").alias("opp")).agg(
        F.count(F.lit(1)).alias("met"), F.count("s.m").alias("used"), F.sum("s.m").alias("margin")
    )
    return pairs.groupBy("SEASON_ID").applyInPandas(_solve_season, _SRS_OUT)

