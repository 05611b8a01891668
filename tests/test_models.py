"""Ratings, distribution summaries and nearest seasons against plain computations."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from courtside.functions.latest import current_team_rows
from courtside.operators import ratings
from courtside.operators import similarity as sim
from courtside.operators import team_records
from courtside.plans import ratings as rating_jobs
from courtside.sources import tables
from tests.conftest import data_root, duck


def _sequential_elo(games):
    rating, played, peak = {}, defaultdict(int), {}
    for _, _, w, l in sorted(games, key=lambda g: (g[0], g[1])):
        rw, rl = rating.get(w, 1500.0), rating.get(l, 1500.0)
        e = 1.0 / (1.0 + 10.0 ** ((rl - rw) / 400.0))
        rating[w], rating[l] = rw + 20.0 * (1.0 - e), rl - 20.0 * (1.0 - e)
        for t in (w, l):
            played[t] += 1
            peak[t] = max(peak.get(t, -math.inf), rating[t])
    return {t: (rating[t], played[t], peak[t]) for t in played}


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_elo_matches_sequential_fold_in_any_chunking(spark, size):
    root = data_root(size)
    games = duck(root).execute(
        f"SELECT GAME_DATE, GAME_ID, winner_id, loser_id FROM ({team_records.RATED_GAMES_SQL})"
    ).fetchall()
    expected = _sequential_elo(games)
    rows = current_team_rows(tables.team_game_logs(spark, root))
    for max_games in (2_000_000, 37):
        got = {r.TEAM_ID: (r.rating, r.games, r.peak) for r in ratings.elo_ratings(rows, max_games=max_games).collect()}
        assert set(got) == set(expected)
        for t, (r, g, p) in expected.items():
            assert math.isclose(got[t][0], r, abs_tol=1e-9) and got[t][1] == g and math.isclose(got[t][2], p, abs_tol=1e-9)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_simple_rating_system_solves_its_equations(spark, size):
    root = data_root(size)
    games = duck(root).execute(
        "SELECT SEASON_ID, winner_id, loser_id, winner_margin, loser_margin "
        f"FROM ({team_records.RATED_GAMES_SQL}) WHERE _SEASON_TYPE = 'Regular Season'"
    ).fetchall()
    terms = defaultdict(list)
    met = defaultdict(set)
    for season, w, l, wm, lm in games:
        met[(season, w)].add(l)
        met[(season, l)].add(w)
        if wm is not None:
            terms[(season, w)].append((l, wm))
        if lm is not None:
            terms[(season, l)].append((w, lm))
    got = {(r.SEASON_ID, r.TEAM_ID): r for r in rating_jobs.simple_rating_system(spark, root).collect()}
    assert set(got) == set(met)
    for key, rows in terms.items():
        r = got[key]
        assert r.games == len(rows)
        assert math.isclose(r.avg_margin, sum(m for _, m in rows) / len(rows), abs_tol=1e-9)
        opp_mean = sum(got[(key[0], o)].rating for o, _ in rows) / len(rows)
        assert abs(r.rating - r.avg_margin - opp_mean) < 1e-6
    # Each connected group of teams that met averages 0.
    seen = set()
    for key in met:
        if key in seen:
            continue
        group, stack = {key}, [key]
        while stack:
            season, team = stack.pop()
            for o in met[(season, team)]:
                if (season, o) not in group:
                    group.add((season, o))
                    stack.append((season, o))
        seen |= group
        assert abs(sum(got[g].rating for g in group) / len(group)) < 1e-6


def test_similar_seasons_handle_repeated_vectors(spark):
    # Made-up points: eight identical vectors and a few scattered ones.
    rows = [(i, "22000", 10.0, 5.0, 2.0) for i in range(8)] + [(100 + i, "22001", float(i), 1.0, 1.0) for i in range(5)]
    vectors = spark.createDataFrame(rows, "PLAYER_ID bigint, SEASON_ID string, ppg double, rpg double, apg double")
    got = sim.nearest_seasons(vectors, 5).collect()
    mine = sorted((r.rank, r.other_player_id) for r in got if r.PLAYER_ID == 3)
    assert mine == [(1, 0), (2, 1), (3, 2), (4, 4), (5, 5)]
    far = sorted((r.rank, r.other_player_id) for r in got if r.PLAYER_ID == 104)
    assert far == [(1, 103), (2, 102), (3, 101), (4, 100), (5, 0)]
    assert len(got) == 13 * 5
