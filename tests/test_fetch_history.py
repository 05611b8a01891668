"""Histories take in every fetched record once, in whatever order and however often batches come."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from courtside.operators import team_records as tro
from courtside.plans.fetch_history import APPEND_FETCH_HISTORY_SQL, append_fetch_history
from courtside.sources.history import History
from tests.compare import assert_same, spark_rows
from tests.conftest import data_root, duck


def _folder() -> str:
    return tempfile.mkdtemp(prefix="courtside-history-")


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_ledger_matches_expected_and_reruns_add_nothing(spark, size):
    root, base = data_root(size), _folder()
    first = append_fetch_history(spark, root, base)
    assert_same(first, duck(root), APPEND_FETCH_HISTORY_SQL)
    rows = spark_rows(first)
    assert spark_rows(append_fetch_history(spark, root, base)) == rows


def test_batches_in_any_order_and_stopped_loads(spark):
    # Made-up fetches: a correction, one that only repeats, a player without id, and the copy of a row.
    day = dt.date(2024, 1, 1)
    rows = [
        (day, "001", 1, dt.datetime(2024, 1, 1, 23), 10),
        (day, "001", 1, dt.datetime(2024, 1, 2, 1), 11),
        (day, "001", 1, dt.datetime(2024, 1, 3, 1), 11),
        (day, "001", None, dt.datetime(2024, 1, 1, 5), None),
        (day, "001", None, dt.datetime(2024, 1, 3, 5), None),
        (day, "001", None, dt.datetime(2024, 1, 3, 5), None),
    ]
    logs = spark.createDataFrame(rows, "GAME_DATE date, GAME_ID string, PLAYER_ID long, _FETCHED_AT timestamp, PTS long")
    batch = lambda d: logs.where(F.dayofmonth("_FETCHED_AT") == d)
    expected = [(dt.date(2024, 1, 1), 2, 2, 0), (dt.date(2024, 1, 2), 1, 1, 1), (dt.date(2024, 1, 3), 3, 2, 0)]
    history = History(spark, _folder(), logs.schema, ["GAME_ID", "PLAYER_ID"])
    for d in (3, 1, 1, 2, 3):
        history.append(batch(d))
    assert sorted(map(tuple, history.batches().collect())) == expected
    assert history.ledger().count() == 3
    # Rows of a load that never reached the ledger are not read.
    batch(2).drop("GAME_DATE").write.parquet(f"{history.path}/records/load=stopped/GAME_DATE=2024-01-01")
    assert history.read().count() == 5
    # The rest of a batch that came in part is added, and only that.
    late = batch(2).withColumn("PLAYER_ID", F.lit(9).cast("long"))
    history.append(batch(2).union(late))
    assert history.read().count() == 6 and history.ledger().count() == 4


def test_franchise_returns_to_an_old_name_on_one_day(spark):
    # Made-up games; on the second day the name changes twice.
    games = [("A", 1, 1), ("A", 2, 2), ("B", 2, 3), ("A", 2, 4), ("A", 3, 5), ("B", 4, 6), (None, 5, 7)]
    rows = [(7, dt.date(2024, 1, d), f"00{g}", name, "X") for name, d, g in games]
    found = tro.team_identity_history(
        spark.createDataFrame(rows, "TEAM_ID long, GAME_DATE date, GAME_ID string, TEAM_NAME string, TEAM_ABBREVIATION string")
    )
    got = [(r.period, r.TEAM_NAME, r.valid_from.day, r.valid_to and r.valid_to.day, r.games) for r in found.orderBy("period").collect()]
    assert got == [(1, "A", 1, 2, 2), (2, "B", 2, 2, 1), (3, "A", 2, 3, 2), (4, "B", 4, None, 1)]
