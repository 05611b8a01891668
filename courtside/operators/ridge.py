"""Ridge regression of many sparse systems at once, in blocks of columns spread over all tasks.

All groups are solved side by side by conjugate gradients on the rows' side of
the problem: one number per row is sought, and the weights follow from these.
A group's matrix is packed into blocks of whole columns once. A step sends the
rows' numbers to the blocks that use them and adds up what comes back, so it
moves some numbers per row instead of every matrix entry.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.session import checkpoint_root

#: Matrix entries per block, about. A column's entries lie in one block.
BLOCK_CELLS = 1 << 18


def _blocks(cells: DataFrame, block_cells: int) -> DataFrame:
    """One row per block: its sorted row ``ids`` and ``columns``, and each entry's place in these and value."""

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        ids, row = np.unique(part["id"].to_numpy(), return_inverse=True)
        column, columns = pd.factorize(part["column"])
        packed = [row.astype(np.int32).tobytes(), column.astype(np.int32).tobytes(), part["value"].to_numpy(float).tobytes()]
        return pd.DataFrame([[part["group"].iloc[0], part["part"].iloc[0], ids, np.asarray(columns), *packed]])

    kinds = {f.name: f.dataType.simpleString() for f in cells.schema.fields}
    sizes = cells.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / block_cells).alias("parts"))  # one row per group
    dealt = cells.join(F.broadcast(sizes), "group").withColumn("part", F.pmod(F.xxhash64("column"), "parts"))
    schema = f"`group` {kinds['group']}, part long, ids array<long>, columns array<{kinds['column']}>, at_row binary, at_column binary, cell binary"
    packed = dealt.select("group", "part", "id", "column", "value").groupBy("group", "part").applyInPandas(pack, schema)
    return packed.withColumn("block", F.monotonically_increasing_id()).checkpoint()


def _through_blocks(blocks: DataFrame, uses: DataFrame, state: DataFrame, number: str, back: bool) -> DataFrame:
    """Each column's sum of its entries times the rows' ``number``; with ``back``, each row's sum of entries times these."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples(index=False):
                row, column, cell = np.frombuffer(b.at_row, np.int32), np.frombuffer(b.at_column, np.int32), np.frombuffer(b.cell)
                sums = np.bincount(column, cell * np.asarray(b.numbers)[row])
                if back:
                    yield pd.DataFrame({"id": b.ids, "pull": np.bincount(row, cell * sums[column])})
                else:
                    yield pd.DataFrame({"group": b.group, "column": b.columns, "weight": sums})

    listed = F.sort_array(F.collect_list(F.struct("id", F.col(number).alias("number"))))
    sent = uses.join(state.select("id", number), "id").groupBy("block").agg(listed.alias("sent"))
    kinds = {f.name: f.dataType for f in blocks.schema.fields}
    weights = f"`group` {kinds['group'].simpleString()}, `column` {kinds['columns'].elementType.simpleString()}, weight double"
    return blocks.join(sent.select("block", F.col("sent.number").alias("numbers")), "block").mapInPandas(run, "id long, pull double" if back else weights)


def _steps(sums: pd.DataFrame, before: pd.DataFrame | None, done: float) -> pd.DataFrame:
    """Step length ``alpha`` and carried share ``beta`` of each group; both 0 once its error is small enough."""
    steps = sums.set_index("group")
    steps["alpha"], steps["beta"] = 0.0, 0.0
    open_ = steps["size"] > done
    if before is None:
        steps.loc[open_, "alpha"] = steps["size"] / steps["bend"]
    else:
        beta = steps["size"] / before["size"]
        steps.loc[open_, "beta"] = beta
        steps.loc[open_, "alpha"] = steps["size"] / (steps["bend"] - beta * steps["size"] / before["alpha"])
    return steps


def ridge(
    cells: DataFrame, targets: DataFrame, penalty: float, error: float = 1e-7, rounds: int = 1000, block_cells: int = BLOCK_CELLS
) -> DataFrame:
    """The ``weight`` of every (``group``, ``column``) that fits its group's targets best.

    ``cells`` holds the matrix entries other than zero as ``group``, ``row``,
    ``column``, ``value``; ``targets`` one ``target`` per ``group`` and
    ``row``. Per group the weights minimise the squared misses over its rows
    plus ``penalty`` (above 0) times the squared weights. No weight is further
    than ``error`` from the exact solution: the distance is at most the length
    of the rows' remaining error over twice the penalty's root, and a group
    stops when that is small enough. Raises ``RuntimeError`` if ``rounds``
    steps don't get there. Keys must not be null. Only two sums per group
    reach Spark's driver.
    """
    if penalty <= 0:
        raise ValueError("penalty must be above 0")
    spark = cells.sparkSession
    checkpoint_root(spark)
    zero = F.lit(0.0)
    rows = targets.select("group", "row", F.col("target").cast("double").alias("rest"), F.monotonically_increasing_id().alias("id")).checkpoint()
    entries = cells.select("group", "row", "column", F.col("value").cast("double").alias("value"))
    blocks = _blocks(entries.join(rows.select("group", "row", "id"), ["group", "row"]).drop("row"), block_cells)
    uses = blocks.select("block", F.explode("ids").alias("id")).checkpoint()
    state = rows.select("id", "group", "rest", zero.alias("fit"), zero.alias("way"), zero.alias("slope"))
    done, steps = 4 * penalty * error**2, None
    for _ in range(rounds):
        pulls = _through_blocks(blocks, uses, state, "rest", back=True).groupBy("id").agg(F.sum("pull").alias("pull"))
        bent = F.coalesce("pull", zero) + penalty * F.col("rest")
        state = state.join(pulls, "id", "left").withColumn("bent", bent).drop("pull").checkpoint()
        sums = state.groupBy("group").agg(F.sum(F.col("rest") * F.col("rest")).alias("size"), F.sum(F.col("rest") * F.col("bent")).alias("bend"))
        steps = _steps(sums.toPandas(), steps, done)
        if not (steps["size"] > done).any():
            return _through_blocks(blocks, uses, state, "fit", back=False)
        factors = F.broadcast(spark.createDataFrame(steps[["alpha", "beta"]].reset_index()))  # one row per group
        state = (
            state.join(factors, "group")
            .withColumn("way", F.col("rest") + F.col("beta") * F.col("way"))
            .withColumn("slope", F.col("bent") + F.col("beta") * F.col("slope"))
            .withColumn("fit", F.col("fit") + F.col("alpha") * F.col("way"))
            .withColumn("rest", F.col("rest") - F.col("alpha") * F.col("slope"))
            .select("id", "group", "rest", "fit", "way", "slope")
        )
    raise RuntimeError(f"not solved within {rounds} rounds")
