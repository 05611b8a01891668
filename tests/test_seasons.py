"""Season arithmetic on made-up dates and ids: labels, the 1 October rule, ids and eras."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from courtside.functions import minutes
from courtside.functions import seasons as S


def test_labels_start_years_and_eras(spark):
    d = dt.date
    rows = [
        (d(1999, 11, 2), "21999"),
        (d(2000, 3, 1), "21999"),
        (d(2000, 6, 20), "41999"),
        (d(2020, 10, 11), "42019"),
        (d(1946, 11, 1), "21946"),
        (d(2026, 1, 9), "22025"),
        (None, None),
    ]
    df = spark.createDataFrame(rows, "GAME_DATE date, SEASON_ID string")
    got = df.select(
        S.season_start_year("GAME_DATE").alias("start"),
        S.season_label(S.season_start_year("GAME_DATE")).alias("label"),
        S.season_id_year("SEASON_ID").alias("id_year"),
        S.season_id_label("SEASON_ID").alias("id_label"),
        S.season_id_phase("SEASON_ID").alias("phase"),
        S.playoff_id("SEASON_ID").alias("playoff"),
        S.era_by_season("SEASON_ID").alias("era_season"),
        S.era_by_calendar("GAME_DATE").alias("era_calendar"),
    ).collect()
    assert [tuple(r) for r in got] == [
        (1999, "1999-00", 1999, "1999-00", "Regular Season", "41999", "B2000", "B2000"),
        (1999, "1999-00", 1999, "1999-00", "Regular Season", "41999", "B2000", "A2000"),
        (1999, "1999-00", 1999, "1999-00", "Playoffs", "41999", "B2000", "A2000"),
        (2020, "2020-21", 2019, "2019-20", "Playoffs", "42019", "A2000", "A2000"),
        (1946, "1946-47", 1946, "1946-47", "Regular Season", "41946", "B2000", "B2000"),
        (2025, "2025-26", 2025, "2025-26", "Regular Season", "42025", "A2000", "A2000"),
        (None, None, None, None, None, None, "A2000", "A2000"),
    ]


def test_minutes_text(spark):
    # Made-up minutes text, including unreadable values.
    values = ["34:12", " 7:05 ", "120:00", "0:00", "12:60", "12", "abc", "", "   ", None, "1:2"]
    df = spark.createDataFrame([(v,) for v in values], "MIN string")
    got = [
        (r.MIN, r.s, r.ok)
        for r in df.select(
            "MIN", minutes.minutes_to_seconds(F.col("MIN")).alias("s"), minutes.minutes_readable(F.col("MIN")).alias("ok")
        ).collect()
    ]
    assert got == [
        ("34:12", 2052, True),
        (" 7:05 ", 425, True),
        ("120:00", 7200, True),
        ("0:00", 0, True),
        ("12:60", None, False),
        ("12", None, False),
        ("abc", None, False),
        ("", None, True),
        ("   ", None, True),
        (None, None, True),
        ("1:2", None, False),
    ]
