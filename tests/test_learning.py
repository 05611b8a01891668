"""Learned models: feature correctness, held-out scoring and nearest-center assignment."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.functions.latest import current_player_rows, current_team_rows
from courtside.operators import learning
from courtside.sources import tables
from tests.compare import assert_same
from tests.conftest import data_root, duck


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_records_entering_day_match_expected(spark, size):
    root = data_root(size)
    rows = current_team_rows(tables.team_game_logs(spark, root))
    assert_same(learning.records_entering_day(rows), duck(root), learning.RECORDS_ENTERING_DAY_SQL)


def test_outcome_model_scores_held_out_seasons(spark):
    root = data_root("sf0.1")
    rows = current_team_rows(tables.team_game_logs(spark, root))
    result = learning.game_outcome_model(rows, holdout_seasons=3)
    feats = learning.outcome_features(rows)
    last = feats.agg(F.max("start_year")).first()[0]
    held = feats.where(F.col("start_year") > last - 3)
    scores = result.scores.collect()
    assert sum(r.games for r in scores) == held.count()
    assert {r.SEASON_ID for r in scores} == {r.SEASON_ID for r in held.select("SEASON_ID").distinct().collect()}
    preds = result.predictions.collect()
    for s in scores:
        mine = [p for p in preds if p.SEASON_ID == s.SEASON_ID]
        acc = np.mean([(p.p_home > 0.5) == (p.label == 1.0) for p in mine])
        assert abs(acc - s.accuracy) < 1e-9
        assert 0 <= s.brier <= 1 and s.log_loss >= 0


def test_archetypes_assign_every_season_to_its_nearest_center(spark):
    root = data_root("sf0.01")
    rows = current_player_rows(tables.player_game_logs(spark, root))
    result = learning.player_archetypes(rows, tables.player_detail_logs(spark, root), k=6)
    got = result.assignments.collect()
    eligible = learning.season_style(rows, tables.player_detail_logs(spark, root)).count()
    assert len(got) == eligible
    assert len({(r.PLAYER_ID, r.SEASON_ID) for r in got}) == eligible
    centers = np.array(result.centers)
    for r in got:
        d = ((centers - np.array(r.scaled)) ** 2).sum(axis=1)
        assert d[r.cluster] <= d.min() + 1e-9
    again = learning.player_archetypes(rows, tables.player_detail_logs(spark, root), k=6).assignments
    assert {(r.PLAYER_ID, r.SEASON_ID, r.cluster) for r in again.collect()} == {
        (r.PLAYER_ID, r.SEASON_ID, r.cluster) for r in got
    }
