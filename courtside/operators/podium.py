"""One-row podiums: the top ``k`` groups for each of several statistics.

The per-group sums are unpivoted to (statistic, group, value) and ranked with
one window partitioned by statistic; the ``place <= k`` filter plans as a
window group limit, so each task keeps only its local top ``k`` before the
shuffle. A final global aggregate pivots the places into one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def podium(
    rows: DataFrame,
    group_col: str,
    stats: Sequence[str],
    name_col: str,
    value_col: str,
    k: int = 3,
    missing_name: str | None = None,
    missing_value: int | None = None,
) -> DataFrame:
    """Exactly one row with, per statistic and place, the group name and its sum.

    ``name_col``/``value_col`` are format strings over ``stat`` (lower case),
    ``place`` (1-based) and ``suffix`` (empty for place 1, else the place).
    Groups sort by sum descending, NULL sums last, ties by group ascending.
    A place with no group gets ``missing_name``/``missing_value``; with no
    input rows at all every column is NULL.
    """
    sums = rows.groupBy(group_col).agg(*[F.sum(s).cast("bigint").alias(s) for s in stats])
    long = sums.unpivot([group_col], list(stats), "_stat", "_value")
    w = Window.partitionBy("_stat").orderBy(
        F.col("_value").desc_nulls_last(), F.col(group_col).asc_nulls_last()
    )
    places = long.withColumn("_place", F.row_number().over(w)).where(F.col("_place") <= k)

    any_rows = F.count(F.lit(1)) > 0
    cols: list[Column] = []
    for s in stats:
        for place in range(1, k + 1):
            hit = (F.col("_stat") == s) & (F.col("_place") == place)
            filled = F.max(F.when(hit, F.lit(1))).isNotNull()
            name = F.max(F.when(hit, F.col(group_col)))
            value = F.max(F.when(hit, F.col("_value")))
            fmt = {"stat": s.lower(), "place": place, "suffix": "" if place == 1 else str(place)}
            cols.append(
                F.when(filled, name)
                .when(any_rows, F.lit(missing_name).cast("string"))
                .alias(name_col.format(**fmt))
            )
            cols.append(
                F.when(filled, value)
                .when(any_rows, F.lit(missing_value).cast("bigint"))
                .alias(value_col.format(**fmt))
            )
    # A global aggregate always returns one row; with no groups every place is NULL.
    return places.agg(*cols)


def podium_sql(source: str, group: str, stats: Sequence[str], name_of, value_of, missing_name: str, missing_value: str, k: int = 3) -> str:
    """DuckDB SQL of ``podium`` over a relation ``source`` (expected-result queries).

    ``name_of(stat, place)`` and ``value_of(stat, place)`` give the column names.
    """
    parts = []
    for s in stats:
        for place in range(1, k + 1):
            hit = f"stat = '{s}' AND place = {place}"
            filled = f"max(CASE WHEN {hit} THEN 1 END) IS NOT NULL"
            parts.append(
                f"CASE WHEN {filled} THEN max(CASE WHEN {hit} THEN grp END) "
                f"WHEN count(*) > 0 THEN {missing_name} END AS {name_of(s, place)}"
            )
            parts.append(
                f"CAST(CASE WHEN {filled} THEN max(CASE WHEN {hit} THEN v END) "
                f"WHEN count(*) > 0 THEN {missing_value} END AS BIGINT) AS {value_of(s, place)}"
            )
    unions = " UNION ALL ".join(f"SELECT grp, '{s}' AS stat, {s} AS v FROM sums" for s in stats)
    sums = ", ".join(f"sum({s}) AS {s}" for s in stats)
    return f"""sums AS (SELECT {group} AS grp, {sums} FROM {source} GROUP BY {group}),
long AS ({unions}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY stat ORDER BY v DESC NULLS LAST, grp ASC NULLS LAST) AS place
           FROM long)
SELECT {', '.join(parts)} FROM (SELECT * FROM ranked WHERE place <= {k})"""
