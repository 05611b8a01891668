"""Finals rows and series summaries of seasons that are made up and worked out by hand."""

from __future__ import annotations

import datetime as dt

from courtside.operators import finals
from courtside.schemas import PLAYER_GAMES, TEAM_GAMES

# Season, day in June, home team, visitor, winner. AAA beats CCC and then BBB; the next year's last day has no decision.
GAMES = [
    ("42001", 1, "AAA", "CCC", "AAA"),
    ("42001", 5, "AAA", "BBB", "BBB"),
    ("42001", 7, "BBB", "AAA", "AAA"),
    ("42001", 9, "AAA", "BBB", "AAA"),
    ("42002", 4, "BBB", "CCC", "CCC"),
    ("42002", 6, "CCC", "BBB", None),
    ("22001", 9, "AAA", "BBB", "AAA"),
]


def _team_rows(spark):
    rows = []
    for number, (season, day, home, away, winner) in enumerate(GAMES):
        for team, matchup in ((home, f"{home} vs. {away}"), (away, f"{away} @ {home}")):
            rows.append({
                "SEASON_ID": season,
                "GAME_ID": f"00{number}",
                "GAME_DATE": dt.date(int(season[1:]) + 1, 6 if season[0] == "4" else 3, day),
                "TEAM_ABBREVIATION": team,
                "MATCHUP": matchup,
                "WL": winner and ("W" if team == winner else "L"),
                "_SEASON_TYPE": "Playoffs" if season[0] == "4" else "Regular Season",
            })
    return spark.createDataFrame(rows, TEAM_GAMES)


def test_team_rows_of_the_series(spark):
    found = finals.finals_team_rows(_team_rows(spark))
    got = sorted((r.GAME_ID, r.TEAM_ABBREVIATION, r.WL) for r in found.where("GAME_ID IS NOT NULL").collect())
    assert got == [("001", "AAA", "L"), ("001", "BBB", "W"), ("002", "AAA", "W"), ("002", "BBB", "L"), ("003", "AAA", "W"), ("003", "BBB", "L")]
    # The season whose last day names no finalists is one row without values.
    assert found.where("GAME_ID IS NULL").count() == 1


def test_player_rows_of_the_series(spark):
    teams = _team_rows(spark)
    players = [{**r.asDict(), "PLAYER_ID": i, "PTS": i} for i, r in enumerate(teams.orderBy("GAME_ID", "TEAM_ABBREVIATION").collect())]
    found = finals.finals_player_rows(spark.createDataFrame(players, PLAYER_GAMES), teams)
    assert found.columns == PLAYER_GAMES.names
    assert sorted(r.PLAYER_ID for r in found.where("PLAYER_ID IS NOT NULL").collect()) == [2, 3, 4, 5, 6, 7]


def test_series_summary(spark):
    assert [tuple(r) for r in finals.finals_series_summary(_team_rows(spark)).collect()] == [("42001", "AAA", "BBB", 3, 2, 1)]
