"""Season arithmetic: start years, labels, season ids and storage eras.

A season starts on 1 October: a game date before October belongs to the season
that started the year before. A season id is a phase digit ('2' regular season,
'4' playoffs) followed by the start year, e.g. '42023'. The label of start
year 1999 is '1999-00'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REGULAR_SEASON = "Regular Season"
PLAYOFFS = "Playoffs"
SEASON_TYPES = (REGULAR_SEASON, PLAYOFFS)

# Phase digit of a season id -> season type.
PHASES = {"2": REGULAR_SEASON, "4": PLAYOFFS}

FIRST_SEASON = 1946
ERA_CUTOFF = 2000
BOX_SCORE_START = "1996-10-01"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def season_start_year(date: Column | str, first_month: int = 10) -> Column:
    """Start year of the season a date falls in (the year, minus one before ``first_month``)."""
    d = _col(date)
    return (F.year(d) - F.when(F.month(d) < first_month, 1).otherwise(0)).cast("bigint")


def season_label(start_year: Column | str) -> Column:
    """'1999-00' style label of a start year."""
    y = _col(start_year).cast("bigint")
    return F.when(y.isNotNull(), F.format_string("%d-%02d", y, F.pmod(y + 1, F.lit(100))))


def season_id_year(season_id: Column | str) -> Column:
    """Start year of a season id: the id without its phase digit, as an integer."""
    return F.substring(_col(season_id), 2, 2**31 - 1).try_cast("bigint")


def season_id_label(season_id: Column | str) -> Column:
    return season_label(season_id_year(season_id))


def season_id_phase(season_id: Column | str) -> Column:
    first = F.substring(_col(season_id), 1, 1)
    expr = F.when(first == "2", F.lit(REGULAR_SEASON)).when(first == "4", F.lit(PLAYOFFS))
    return expr.otherwise(F.lit(None).cast("string"))


def playoff_id(season_id: Column | str) -> Column:
    """The playoff id of the same season: '4' followed by the start year."""
    return F.concat(F.lit("4"), F.substring(_col(season_id), 2, 2**31 - 1))


def era(year: Column | str, cutoff: int = ERA_CUTOFF) -> Column:
    """Storage era of a year: 'B2000' before ``cutoff``, else 'A2000'."""
    return F.when(_col(year) < cutoff, F.lit("B2000")).otherwise(F.lit("A2000"))


def era_by_season(season_id: Column | str, cutoff: int = ERA_CUTOFF) -> Column:
    """Era routing used by the game-log tables: by the season's start year."""
    return era(season_id_year(season_id), cutoff)


def era_by_calendar(date: Column | str, cutoff: int = ERA_CUTOFF) -> Column:
    """Era routing used by box scores and detail logs: by calendar year of the date."""
    return era(F.year(_col(date)), cutoff)
