"""Ranking helpers that stay distributed.

``competition_rank`` gives SQL ``RANK`` semantics (1 + number of rows with a
larger value; NULL values rank after all others) without moving every row into
one window partition: only the distinct values are ranked, and the ranks are
joined back on a null-safe key. The number of distinct values is bounded by
the value range, not by the number of rows.

The input (typically one row per player or team) is checkpointed first, so
the two branches read it back instead of recomputing its upstream twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.session import checkpoint_root


def competition_rank(
    df: DataFrame,
    value_col: str,
    rank_col: str = "rank",
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``rank_col``: 1 + number of rows (in the same partition) with a larger value."""
    checkpoint_root(df.sparkSession)
    df = df.checkpoint(eager=True)
    keys = [*partition_cols, value_col]
    freq = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rank_n"))
    w = (
        Window.partitionBy(*partition_cols)
        .orderBy(F.col(value_col).desc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = freq.select(
        *[F.col(k).alias(f"_rank_{k}") for k in keys],
        (F.coalesce(F.sum("_rank_n").over(w), F.lit(0)) + 1).cast("bigint").alias(rank_col),
    )
    cond = [df[k].eqNullSafe(ranks[f"_rank_{k}"]) for k in keys]
    return df.join(ranks, cond, "inner").drop(*[f"_rank_{k}" for k in keys])


def top_n(df: DataFrame, n: int, *order: Column) -> DataFrame:
    """The first ``n`` rows in ``order`` (plans as a distributed take-ordered)."""
    return df.orderBy(*order).limit(n)
