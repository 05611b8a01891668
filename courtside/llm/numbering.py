"""Number the rows of groups of any size without gathering a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from courtside.session import checkpoint_root

#: Bits that hold a row's place within its partition in Spark's increasing ids.
ROW_BITS = 33


def numbered(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with the ``place`` of each in its group, from 0 in ascending ``order``, and the ``size`` of the group.

    All rows are sorted once over all tasks. Each task then holds one slice
    of a group at most per group, and what counts is where the slices begin.
    """
    checkpoint_root(rows.sparkSession)
    keys = [group, *order]
    spread = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    held = spread.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    held = held.withColumn("_slice", F.shiftright("_row", ROW_BITS))
    slices = held.groupBy(group, "_slice").agg(F.min("_row").alias("_first"), F.count("*").alias("_count"))
    earlier = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    begins = slices.select(
        group,
        "_slice",
        (F.coalesce(F.sum("_count").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_count").over(Window.partitionBy(group)).alias("size"),
    )
    found = held.join(begins, [group, "_slice"]).withColumn("place", F.col("_row") + F.col("_shift"))
    return found.select(*rows.columns, "place", "size")


def text_numbers(docs: DataFrame) -> DataFrame | None:
    """If some ``doc_id`` has several texts: ``id``, ``mark`` (a hash of the text) and a ``number`` for each, in order of these."""
    texts = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("mark")).where("id IS NOT NULL")
    if texts.groupBy("id").agg(F.min("mark").alias("a"), F.max("mark").alias("b")).where("a <> b").isEmpty():
        return None
    known = numbered(texts.distinct().withColumn("all", F.lit(0)), "all", ["id", "mark"])
    return known.select("id", "mark", F.col("place").alias("number"))
