"""Plan checks: no Cartesian products, no row-at-a-time Python, pruned scans, partition filters."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from courtside.plans import box_scores, finals, leaderboards, loads, player_form, quality, team_records
from tests.conftest import data_root

JOBS = {
    "career_points_leaders": leaderboards.career_points_leaders,
    "player_season_totals": leaderboards.player_season_totals,
    "finals_player_rows": finals.finals_player_rows,
    "finals_series_summary": finals.finals_series_summary,
    "longest_win_streaks": team_records.longest_win_streaks,
    "head_to_head_records": team_records.head_to_head_records,
    "rolling_scoring_form": player_form.rolling_scoring_form,
    "career_milestone_games": player_form.career_milestone_games,
    "team_player_points_mismatch": quality.team_player_points_mismatch,
    "box_score_doc_violations": box_scores.box_score_doc_violations,
}

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_cartesian_product_or_python_rows(spark, name):
    df = JOBS[name](spark, data_root("sf0.01"))
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    for op in FORBIDDEN:
        assert op not in plan, (name, op)


def test_leaderboard_scan_reads_only_needed_columns(spark):
    from courtside.functions.latest import current_player_rows
    from courtside.operators import leaderboards as lb
    from courtside.sources import tables

    rows = current_player_rows(tables.player_game_logs(spark, data_root("sf0.01")))
    df = lb.player_season_totals(rows)
    plan = _plan(df)
    read = plan[plan.index("ReadSchema:") :].split("\n")[0]
    for unused in ("FANTASY_PTS", "MATCHUP", "TEAM_NAME", "FG_PCT", "VIDEO_AVAILABLE"):
        assert unused not in read, read


def test_latest_rows_limit_repeats_before_the_shuffle(spark):
    from courtside.functions.latest import current_player_rows
    from courtside.sources import tables

    # A hot key: one made-up record repeated so it holds a third of the rows.
    logs = tables.player_game_logs(spark, data_root("sf0.01"))
    hot = logs.limit(1)
    n = logs.count() // 2
    copies = hot.select("*", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("_copy")).drop("_copy")
    skewed = logs.unionByName(copies)
    df = current_player_rows(skewed)
    assert df.count() == current_player_rows(logs).count()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_one_date_read_prunes_partitions(spark):
    root = data_root("sf0.01")
    location = os.path.join(tempfile.mkdtemp(prefix="courtside-prune-"), "team_games")
    table = loads.backfill_team_game_logs(spark, root, location)
    day = table.agg(F.max("GAME_DATE")).first()[0]
    one = table.where(F.col("GAME_DATE") == F.lit(day))
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(GAME_DATE" in plan
    assert one.count() > 0
