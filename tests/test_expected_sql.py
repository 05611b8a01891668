"""Each query against its expected-result DuckDB SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from courtside.operators import box_scores as bxo
from courtside.operators import finals as fo
from courtside.operators import ingest as ino
from courtside.operators import quality as qo
from courtside.operators import leaderboards as lb
from courtside.operators import player_form as pfo
from courtside.operators import player_value as pvo
from courtside.operators import team_records as tro
from courtside.plans import box_scores, finals, ingest, leaderboards, player_form, player_value, quality, team_records
from tests.compare import assert_same
from tests.conftest import data_root, duck

CASES = {
    "career_points_leaders": (leaderboards.career_points_leaders, lb.CAREER_POINTS_LEADERS_SQL),
    "career_assists_leaders": (leaderboards.career_assists_leaders, lb.CAREER_ASSISTS_LEADERS_SQL),
    "career_rebounds_leaders": (leaderboards.career_rebounds_leaders, lb.CAREER_REBOUNDS_LEADERS_SQL),
    "career_blocks_leaders": (leaderboards.career_blocks_leaders, lb.CAREER_BLOCKS_LEADERS_SQL),
    "career_steals_leaders": (leaderboards.career_steals_leaders, lb.CAREER_STEALS_LEADERS_SQL),
    "career_threes_leaders": (leaderboards.career_threes_leaders, lb.CAREER_THREES_LEADERS_SQL),
    "career_minutes_leaders": (leaderboards.career_minutes_leaders, lb.CAREER_MINUTES_LEADERS_SQL),
    "career_triple_doubles": (leaderboards.career_triple_doubles, lb.CAREER_TRIPLE_DOUBLES_SQL),
    "three_point_leaders": (leaderboards.three_point_leaders, lb.THREE_POINT_LEADERS_SQL),
    "five_three_games": (leaderboards.five_three_games, lb.FIVE_THREE_GAMES_SQL),
    "efficient_playoff_scorers": (leaderboards.efficient_playoff_scorers, lb.EFFICIENT_PLAYOFF_SCORERS_SQL),
    "playoff_triple_double_club": (leaderboards.playoff_triple_double_club, lb.PLAYOFF_TRIPLE_DOUBLE_CLUB_SQL),
    "all_round_playoff_runs": (leaderboards.all_round_playoff_runs, lb.ALL_ROUND_PLAYOFF_RUNS_SQL),
    "milestone_seasons": (leaderboards.milestone_seasons, lb.MILESTONE_SEASONS_SQL),
    "player_season_totals": (leaderboards.player_season_totals, lb.PLAYER_SEASON_TOTALS_SQL),
    "finals_dates": (finals.finals_dates, fo.FINALS_DATES_SQL),
    "finals_matchups": (finals.finals_matchups, fo.FINALS_MATCHUPS_SQL),
    "active_finals_veterans": (finals.active_finals_veterans, fo.ACTIVE_FINALS_VETERANS_SQL),
    "finals_shot_volume": (finals.finals_shot_volume, fo.FINALS_SHOT_VOLUME_SQL),
    "finals_podium": (finals.finals_podium, fo.FINALS_PODIUM_SQL),
    "finals_ppg_bos": (finals.finals_ppg_bos, fo.FINALS_PPG_BOS_SQL),
    "finals_threes_bos": (finals.finals_threes_bos, fo.FINALS_THREES_BOS_SQL),
    "season_standings": (team_records.season_standings, tro.SEASON_STANDINGS_SQL),
    "opening_win_streaks": (team_records.opening_win_streaks, tro.OPENING_WIN_STREAKS_SQL),
    "longest_win_streaks": (team_records.longest_win_streaks, tro.LONGEST_WIN_STREAKS_SQL),
    "head_to_head_records": (team_records.head_to_head_records, tro.HEAD_TO_HEAD_RECORDS_SQL),
    "playoff_series_results": (team_records.playoff_series_results, tro.PLAYOFF_SERIES_RESULTS_SQL),
    "career_milestone_games": (player_form.career_milestone_games, pfo.CAREER_MILESTONE_GAMES_SQL),
    "rolling_scoring_form": (player_form.rolling_scoring_form, pfo.ROLLING_SCORING_FORM_SQL),
    "teammate_triple_doubles": (player_form.teammate_triple_doubles, pfo.TEAMMATE_TRIPLE_DOUBLES_SQL),
    "rookie_playoff_points": (player_form.rookie_playoff_points, pfo.ROOKIE_PLAYOFF_POINTS_SQL),
    "period_podium": (player_form.period_podium, pfo.PERIOD_PODIUM_SQL),
    "decode_season_ids": (ingest.decode_season_ids, ino.DECODE_SEASON_IDS_SQL),
    "season_calendar": (ingest.season_calendar, ino.SEASON_CALENDAR_SQL),
    "game_log_eras": (ingest.game_log_eras, ino.GAME_LOG_ERAS_SQL),
    "game_index": (ingest.game_index, ino.GAME_INDEX_SQL),
    "expected_fetch_slices": (ingest.expected_fetch_slices, ino.EXPECTED_FETCH_SLICES_SQL),
    "pending_box_score_games": (ingest.pending_box_score_games, ino.PENDING_BOX_SCORE_GAMES_SQL),
    "player_plus_minus_leaders": (leaderboards.player_plus_minus_leaders, lb.PLAYER_PLUS_MINUS_LEADERS_SQL),
    "season_series_sweeps": (team_records.season_series_sweeps, tro.SEASON_SERIES_SWEEPS_SQL),
    "back_to_back_fatigue": (team_records.back_to_back_fatigue, tro.BACK_TO_BACK_FATIGUE_SQL),
    "team_identity_history": (team_records.team_identity_history, tro.TEAM_IDENTITY_HISTORY_SQL),
    "team_four_factors": (team_records.team_four_factors, tro.TEAM_FOUR_FACTORS_SQL),
    "career_scoring_record": (player_value.career_scoring_record, pvo.CAREER_SCORING_RECORD_SQL),
    "player_absence_impact": (player_value.player_absence_impact, pvo.PLAYER_ABSENCE_IMPACT_SQL),
    "player_scoring_projections": (player_value.player_scoring_projections, pvo.PLAYER_SCORING_PROJECTIONS_SQL),
    "player_advanced_seasons": (player_value.player_advanced_seasons, pvo.PLAYER_ADVANCED_SEASONS_SQL),
    "teammate_pair_records": (player_form.teammate_pair_records, pfo.TEAMMATE_PAIR_RECORDS_SQL),
    "detail_value_mismatches": (quality.detail_value_mismatches, qo.DETAIL_VALUE_MISMATCHES_SQL),
    "pending_season_documents": (ingest.pending_season_documents, ino.PENDING_SEASON_DOCUMENTS_SQL),
    "directory_ids_by_final_year": (ingest.directory_ids_by_final_year, ino.DIRECTORY_IDS_BY_FINAL_YEAR_SQL),
    "player_rows_per_date": (quality.player_rows_per_date, qo.PLAYER_ROWS_PER_DATE_SQL),
    "detail_rows_per_season": (quality.detail_rows_per_season, qo.DETAIL_ROWS_PER_SEASON_SQL),
    "directory_duplicate_ids": (quality.directory_duplicate_ids, qo.DIRECTORY_DUPLICATE_IDS_SQL),
    "required_field_nulls": (quality.required_field_nulls, qo.REQUIRED_FIELD_NULLS_SQL),
    "team_player_points_mismatch": (quality.team_player_points_mismatch, qo.TEAM_PLAYER_POINTS_MISMATCH_SQL),
    "log_players_missing_from_directory": (
        quality.log_players_missing_from_directory,
        qo.LOG_PLAYERS_MISSING_FROM_DIRECTORY_SQL,
    ),
    "namesake_report": (quality.namesake_report, qo.NAMESAKE_REPORT_SQL),
    "directory_year_mismatch": (quality.directory_year_mismatch, qo.DIRECTORY_YEAR_MISMATCH_SQL),
    "box_score_completeness_check": (quality.box_score_completeness_check, qo.BOX_SCORE_COMPLETENESS_CHECK_SQL),
    "box_score_player_records": (box_scores.box_score_player_records, bxo.BOX_SCORE_PLAYER_RECORDS_SQL),
    "box_score_team_records": (box_scores.box_score_team_records, bxo.BOX_SCORE_TEAM_RECORDS_SQL),
    "box_score_doc_violations": (box_scores.box_score_doc_violations, bxo.BOX_SCORE_DOC_VIOLATIONS_SQL),
    "box_score_minutes_parse": (box_scores.box_score_minutes_parse, bxo.BOX_SCORE_MINUTES_PARSE_SQL),
    "staged_box_rows_per_date": (box_scores.staged_box_rows_per_date, bxo.STAGED_BOX_ROWS_PER_DATE_SQL),
    "detail_repair_plan": (box_scores.detail_repair_plan, bxo.DETAIL_REPAIR_PLAN_SQL),
    "box_score_sync_plan": (box_scores.box_score_sync_plan, bxo.BOX_SCORE_SYNC_PLAN_SQL),
}


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, name, size):
    job, sql = CASES[name]
    root = data_root(size)
    con = duck(root)
    if "finals_player_rows" in sql:
        con.register("finals_player_rows", finals.finals_player_rows(spark, root).toArrow())
    assert_same(job(spark, root), con, sql)


def _brute_longest(games):
    """Longest win run per (season, team) by walking the ordered games."""
    out = {}
    by_key = {}
    for season, team, date, gid, wl in games:
        by_key.setdefault((season, team), []).append((date, gid, wl))
    for key, rows in by_key.items():
        best, start, end, cur, cur_start = 0, None, None, 0, None
        for date, _, wl in sorted(rows):
            if wl == "W":
                cur_start = date if cur == 0 else cur_start
                cur += 1
                if cur > best:
                    best, start, end = cur, cur_start, date
            else:
                cur = 0
        out[key] = (best, start, end)
    return out


def test_longest_win_streaks_on_made_up_sequences(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    d = dt.date
    # Made-up team rows: several games on one date, tied runs, a season without wins.
    seq = [
        ("22001", 1, d(2001, 11, 1), "0020100001", "W"),
        ("22001", 1, d(2001, 11, 2), "0020100003", "W"),
        ("22001", 1, d(2001, 11, 2), "0020100002", "L"),
        ("22001", 1, d(2001, 11, 3), "0020100004", "W"),
        ("22001", 1, d(2001, 11, 3), "0020100005", "W"),
        ("22001", 1, d(2001, 11, 4), "0020100006", "L"),
        ("22001", 1, d(2001, 11, 5), "0020100007", "W"),
        ("22001", 1, d(2001, 11, 6), "0020100008", "W"),
        ("22001", 1, d(2001, 11, 7), "0020100009", "W"),
        ("22001", 2, d(2001, 11, 1), "0020100001", "L"),
        ("22001", 2, d(2001, 11, 2), "0020100010", "L"),
        ("22002", 1, d(2002, 11, 1), "0020200001", "W"),
        ("22002", 1, d(2002, 11, 2), "0020200002", "W"),
        ("22002", 1, d(2002, 11, 3), "0020200003", "L"),
        ("22002", 1, d(2002, 11, 4), "0020200004", "W"),
        ("22002", 1, d(2002, 11, 5), "0020200005", "W"),
        ("22002", 1, d(2002, 11, 6), "0020200006", None),
    ]
    df = spark.createDataFrame(seq, "SEASON_ID string, TEAM_ID bigint, GAME_DATE date, GAME_ID string, WL string")
    df = df.withColumn("_SEASON_TYPE", F.lit("Regular Season"))
    got = {(r.SEASON_ID, r.TEAM_ID): (r.longest_streak, r.streak_start, r.streak_end) for r in tro.longest_win_streaks(df).collect()}
    expected = _brute_longest([g for g in seq if g[4] is not None])
    assert got == expected
    assert got[("22001", 1)] == (3, d(2001, 11, 2), d(2001, 11, 3))
    assert got[("22001", 2)] == (0, None, None)
    assert got[("22002", 1)] == (2, d(2002, 11, 1), d(2002, 11, 2))
