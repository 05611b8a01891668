"""Sample documents so that their tokens meet target shares of sources, languages and topics.

The weights come from iterative proportional fitting: the cells of all margins
together are scaled to each margin's targets in turn until they hold at once.
A cell's weight is the probability with which each of its documents is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from courtside.llm.topics import fit_topics, topic_and_words
from courtside.session import checkpoint_root
from courtside.sources.tables import read_table

#: By default a margin's target shares are its own to this power, evened out a little.
EVENNESS = 0.85
#: Share of all tokens that a sample holds.
SAMPLE_SHARE = 0.5
#: Up to this many combinations of margins are sent to every task; beyond it, each one's documents are spread over ``SPREAD`` tasks.
SENT_CELLS = 100_000
SPREAD = 64


def flattened(cells: DataFrame, column: str, power: float = EVENNESS) -> DataFrame:
    """Target shares of a margin in proportion to its present ones to a power below one."""
    sums = cells.groupBy(F.col(column).alias("value")).agg(F.pow(F.sum("tokens").cast("double"), F.lit(power)).alias("part"))
    total = sums.agg(F.sum("part").alias("total"))
    return sums.join(F.broadcast(total)).select("value", (F.col("part") / F.col("total")).alias("target"))  # total: one row


def raked(cells: DataFrame, targets: dict[str, DataFrame], share: float, rounds: int = 20, drift: float = 5e-3) -> DataFrame:
    """Add to each cell the ``keep`` probability that meets all targets.

    ``cells`` has the margins' columns and ``tokens``, one row per combination
    of values. Each of ``targets`` maps the values (``value``) of a margin to
    a share (``target``) of the sampled tokens, which are ``share`` of all; a
    value without one is not sampled, and null is a value like any other.
    Probabilities stay at most 1, so a target beyond all the tokens there are
    is met as far as it can be. Stops when a round changes no probability by
    more than the factor 1 + ``drift``.
    """
    checkpoint_root(cells.sparkSession)
    wanted = float(cells.agg(F.sum("tokens")).first()[0] or 0) * share
    for name, target in targets.items():
        goal = target.select(F.col("value").alias("its"), (F.col("target") * wanted).alias(f"goal_{name}"))
        cells = cells.join(goal, cells[name].eqNullSafe(goal["its"]), "left").drop("its").fillna(0.0, [f"goal_{name}"])
    cells = cells.withColumn("keep", F.lit(float(share))).checkpoint()
    for _ in range(rounds):
        step = cells.withColumn("before", F.col("keep"))
        for name in targets:
            held = F.sum(F.col("tokens") * F.col("keep")).over(Window.partitionBy(name))
            scaled = F.when(held > 0, F.col("keep") * F.col(f"goal_{name}") / held).otherwise(0.0)
            step = step.withColumn("keep", F.least(F.lit(1.0), scaled))
        cells = step.checkpoint()
        moved = cells.where("before > 0").agg(F.max(F.abs(F.col("keep") / F.col("before") - 1))).first()[0]
        if (moved or 0.0) <= drift:
            break
        cells = cells.drop("before")
    return cells


def with_keep(rows: DataFrame, weights: DataFrame, margins: dict[str, Column], code: Column, sent: int = SENT_CELLS) -> DataFrame:
    """Add the ``keep`` of each row's cell without gathering a cell's rows in one task.

    ``weights`` has one row per cell, its values in columns named ``of_`` and
    the margin. Beyond ``sent`` cells, rows are spread by ``code``, a hash of them.
    """
    same = F.lit(True)
    for name, value in margins.items():
        same = same & value.eqNullSafe(F.col(f"of_{name}"))
    if weights.count() <= sent:
        return rows.join(F.broadcast(weights), same)
    spread = weights.withColumn("of_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    parts = rows.withColumn("part", F.pmod(code, F.lit(SPREAD)).cast("int"))
    return parts.join(spread, same & (F.col("part") == F.col("of_part")))


def mixed_documents(docs: DataFrame, targets: dict[str, DataFrame] | None = None, share: float = SAMPLE_SHARE, column: str = "mix") -> DataFrame:
    """Every document with its topic, number of words, probability and whether it is in the sample.

    Adds a struct, named by ``column``, of ``topic``, ``n_words``, ``keep`` and ``sampled``
    to the columns of ``docs``. Margins are ``source``, ``lang`` and the
    topic; ``targets`` gives shares for some or all of them, the others are
    evened out a little. The draw is a hash of the id and the text: it is the
    same in every run, and copies share their fate. Empty texts weigh one word.
    """
    margins = {"source": F.col("row.source"), "lang": F.col("row.lang"), "topic": F.col("mix.topic")}
    whole = F.struct(*(f"`{c}`" for c in docs.columns)).alias("row")
    rows = docs.select(whole, topic_and_words(fit_topics(docs)).alias("mix"))
    size = F.greatest(F.col("mix.n_words"), F.lit(1))
    cells = rows.groupBy(*(value.alias(name) for name, value in margins.items())).agg(F.sum(size).alias("tokens"))
    checkpoint_root(docs.sparkSession)
    cells = cells.checkpoint()
    chosen = {name: (targets or {}).get(name) or flattened(cells, name) for name in margins}
    weights = raked(cells, chosen, share).select(*(F.col(name).alias(f"of_{name}") for name in margins), "keep")
    draw = F.pmod(F.xxhash64("row.doc_id", "row.text", F.lit("mix")), F.lit(1 << 52)) / float(1 << 52)
    return with_keep(rows, weights, margins, F.xxhash64("row.doc_id", "row.text")).select(
        *(F.col("row")[c].alias(c) for c in docs.columns if c != column),
        F.struct("mix.topic", "mix.n_words", "keep", (draw < F.col("keep")).alias("sampled")).alias(column),
    )


def sampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Sampling probability of every document under evened-out shares of sources, languages and topics, and the draw."""
    mixed = mixed_documents(read_table(spark, root, "documents"))
    return mixed.select("doc_id", "source", "lang", "mix.*")
