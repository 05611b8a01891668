"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from courtside.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` has long columns ``a`` and ``b``; the result has ``node`` and
    ``root``, one row per node that has a link to another node. Every round
    links the neighbours of a node to its smallest neighbour, first the larger
    and then the smaller ones, until each component is one star; the number of
    rounds grows with the logarithm of its size. The smallest neighbour is an
    aggregate joined back to the links, so a node with very many links is
    never gathered in one task. Rounds are cut by reliable checkpoints.
    """
    checkpoint_root(links.sparkSession)
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars, state = _stored(stars)
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars, reached = _stored(smaller.union(lowest).distinct())
        if reached == state:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = reached


def _stored(links: DataFrame) -> tuple[DataFrame, tuple]:
    links = links.checkpoint()
    mark = F.xxhash64("a", "b")
    return links, tuple(links.agg(F.count("*"), F.bit_xor(mark), F.sum(mark % 1000003)).first())
