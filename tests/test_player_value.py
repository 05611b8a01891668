"""The ridge solver, adjusted ratings, scoring records and player profiles against plain computations."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import numpy as np
import pytest

from courtside.functions.latest import CURRENT_PLAYER_ROWS_SQL
from courtside.operators.player_value import career_scoring_record, player_profiles
from courtside.operators.ridge import ridge
from courtside.plans import player_value
from courtside.sources.releases import Releases
from tests.conftest import data_root, duck

CELLS = "`group` string, `row` long, `column` long, value double"
TARGETS = "`group` string, `row` long, target double"


def _solved(matrix, target, penalty):
    return np.linalg.solve(matrix.T @ matrix + penalty * np.eye(matrix.shape[1]), matrix.T @ target)


def test_ridge_solves_each_group(spark):
    rng = np.random.default_rng(5)
    cells, targets, expected = [], [], {}
    for group, (rows, columns, scale) in {"wide": (6, 30, 1.0), "tall": (80, 12, 3.0), "one": (1, 1, 1.0), "still": (4, 3, 1.0)}.items():
        matrix = rng.normal(size=(rows, columns)) * (rng.random((rows, columns)) < 0.6) * scale
        matrix[0] += 0.5
        target = np.zeros(rows) if group == "still" else rng.normal(size=rows) * 20
        cells += [(group, r, c, float(matrix[r, c])) for r, c in np.argwhere(matrix).tolist()]
        targets += [(group, r, float(t)) for r, t in enumerate(target)]
        expected.update({(group, c): w for c, w in enumerate(_solved(matrix, target, 0.5))})
    found = ridge(spark.createDataFrame(cells, CELLS), spark.createDataFrame(targets, TARGETS), penalty=0.5).collect()
    assert {(r.group, r.column) for r in found} == set(expected) and len(found) == len(expected)
    assert max(abs(r.weight - expected[r.group, r.column]) for r in found) < 1e-6
    split = ridge(spark.createDataFrame(cells, CELLS), spark.createDataFrame(targets, TARGETS), penalty=0.5, block_cells=40).collect()
    assert len(split) == len(expected) and max(abs(r.weight - expected[r.group, r.column]) for r in split) < 1e-6


def test_ridge_of_nothing_and_without_a_penalty(spark):
    cells, targets = spark.createDataFrame([], CELLS), spark.createDataFrame([], TARGETS)
    assert ridge(cells, targets, penalty=1.0).count() == 0
    with pytest.raises(ValueError):
        ridge(cells, targets, penalty=0.0)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_adjusted_ratings_equal_a_dense_solution(spark, size):
    root = data_root(size)
    rows = duck(root).execute(
        f"SELECT SEASON_ID, GAME_ID, TEAM_ID, PLAYER_ID, MIN, PTS FROM ({CURRENT_PLAYER_ROWS_SQL}) WHERE _SEASON_TYPE = 'Regular Season' "
        "AND MIN > 0 AND PLAYER_ID IS NOT NULL AND TEAM_ID IS NOT NULL AND SEASON_ID IS NOT NULL AND PTS IS NOT NULL"
    ).fetchall()
    seasons = defaultdict(lambda: defaultdict(list))
    for season, game, *line in rows:
        seasons[season][game].append(line)
    expected = {}
    for season, games in seasons.items():
        games = [lines for lines in games.values() if len({line[0] for line in lines}) == 2]
        players = sorted({line[1] for lines in games for line in lines})
        matrix, margin, totals = np.zeros((len(games), len(players))), np.zeros(len(games)), defaultdict(lambda: [0, 0])
        for g, lines in enumerate(games):
            for team, player, minutes, points in lines:
                side = 1 if team == lines[0][0] else -1
                matrix[g, players.index(player)] += side * minutes / 48
                margin[g] += side * points
                totals[player][0] += 1
                totals[player][1] += minutes
        for player, rating in zip(players, _solved(matrix, margin, 10.0)):
            expected[season, player] = (rating, *totals[player])
    found = {(r.SEASON_ID, r.PLAYER_ID): (r.rating, r.games, r.minutes) for r in player_value.adjusted_player_ratings(spark, root).collect()}
    assert found and found.keys() == expected.keys()
    for key, (rating, games, minutes) in expected.items():
        assert abs(found[key][0] - rating) < 1e-6 and found[key][1:] == (games, minutes)


def test_a_tie_leaves_the_scoring_record_where_it_is(spark):
    # Made-up careers: 2 draws level with 1 and passes later, 1 takes the record back, 3 and 1 tie at the end.
    lines = [(1, 1, 10), (2, 1, 4), (2, 2, 6), (2, 3, 1), (1, 4, 5), (3, 5, 15), (1, 6, None)]
    rows = spark.createDataFrame(
        [("Regular Season", p, f"Player {p}", dt.date(2001, 1, day), pts) for p, day, pts in lines],
        "_SEASON_TYPE string, PLAYER_ID long, PLAYER_NAME string, GAME_DATE date, PTS long",
    )
    found = [(r.spell, r.PLAYER_ID, r.taken_on.day, r.points, r.lost_on and r.lost_on.day) for r in career_scoring_record(rows).orderBy("spell").collect()]
    assert found == [(1, 1, 1, 10, 3), (2, 2, 3, 11, 4), (3, 1, 4, 15, None)]


def test_profiles_of_made_up_players(spark):
    day = dt.date(2001, 1, 1)
    rows = spark.createDataFrame(
        [
            (1, "A", "22000", 7, "g1", day, 10, 20, 1, None),
            (1, "A ", "22000", 7, "g0", day, 0, 20, 2, None),
            (1, "A", None, None, "g2", day, None, None, None, None),
            (3, "C", "22000", 7, "g1", day, 5, None, 1, 1),
            (None, "D", "22000", 7, "g1", day, 5, 50, 1, 1),
        ],
        "PLAYER_ID long, PLAYER_NAME string, SEASON_ID string, TEAM_ID long, GAME_ID string, GAME_DATE date, MIN long, PTS long, REB long, AST long",
    )
    directory = spark.createDataFrame([(1, None, 1), (2, "B\n", None), (2, "B\n", None)], "PERSON_ID long, DISPLAY_FIRST_LAST string, ROSTERSTATUS long")
    found = {r.PLAYER_ID: r.asDict(recursive=True) for r in player_profiles(directory, rows).collect()}
    assert found == {
        1: {
            "PLAYER_ID": 1,
            "name": "A ",
            "active": True,
            "seasons": [
                {"SEASON_ID": None, "TEAM_ID": None, "games": 0, "pts": None, "reb": None, "ast": None},
                {"SEASON_ID": "22000", "TEAM_ID": 7, "games": 1, "pts": 40, "reb": 3, "ast": None},
            ],
            "best_game": {"GAME_ID": "g0", "GAME_DATE": day, "pts": 20},
        },
        2: {"PLAYER_ID": 2, "name": "B\n", "active": None, "seasons": [], "best_game": None},
        3: {
            "PLAYER_ID": 3,
            "name": "C",
            "active": None,
            "seasons": [{"SEASON_ID": "22000", "TEAM_ID": 7, "games": 1, "pts": None, "reb": 1, "ast": 1}],
            "best_game": None,
        },
    }


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_profiles_are_published_one_a_line(spark, scratch_dir, size):
    location = f"{scratch_dir}/profiles-{size}"
    rows = player_value.player_profiles(spark, data_root(size), location).collect()
    lines = [json.loads(r.value) for r in Releases(spark, location).read_lines(player_value.PROFILES, []).collect()]
    assert len(rows) == len({r.PLAYER_ID for r in rows}) > 0
    assert {line["PLAYER_ID"]: (line["name"], len(line["seasons"])) for line in lines} == {r.PLAYER_ID: (r.name, len(r.seasons)) for r in rows}
