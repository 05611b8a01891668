"""A Merkle manifest of a dataset: one root for all documents, and a proof for each.

Every document is a leaf. The leaves of a source, in order of ``doc_id``, are
hashed together in runs of 16, and so are the results, until one node is left;
the nodes of all sources are then joined in the same way to the root. A proof
lists what stands before and after a document's own node in each run on its
way up, so whoever holds the root can check a document with its proof alone.

Proofs come from one multiproof per block of 4,096 neighbouring leaves: only
nodes beside the block's own way to the root are fetched, once for all of its
leaves. What lies inside is derived from the leaves themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from courtside.llm.numbering import numbered
from courtside.session import checkpoint_root

#: Nodes in a run, and the levels of runs that a block of leaves holds whole.
RUN = 16
INNER = 3
BLOCK = RUN**INNER
#: More levels than any tree has.
LEVELS = 14
#: The tree over all sources; those of sources are named by "" for null, or "=" and the source.
TOP = "top"
#: Rows in a batch of proofs; each holds some kilobytes.
BATCH = 1024


def leaf(text: str) -> Column:
    """Hash of a document whose text is the column ``text``.

    It covers doc_id, source, lang, n_chars and the text: each as its length in
    bytes, a colon and the value, or as "-" if it is null.
    """
    values = [F.col(f"`{c}`").cast("string") for c in ("doc_id", "source", "lang", "n_chars", text)]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def built(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All runs of the trees over ``nodes``, and the last node of each tree.

    ``nodes`` has ``tree``, ``size`` (of the tree), ``place`` and ``digest``.
    The runs have ``tree``, ``level``, ``run`` and the ``digests`` in it.
    """
    runs = nodes.select("tree", F.lit(0).alias("level"), F.col("place").alias("run"), F.array("digest").alias("digests")).limit(0)
    last = nodes.where("size = 1").select("tree", "digest")
    largest, level = nodes.agg(F.max("size")).first()[0] or 0, 0
    while largest > 1:
        held = F.array_sort(F.collect_list(F.struct("place", "digest")))  # at most 16
        found = nodes.where("size > 1").groupBy("tree", "size", F.shiftright("place", 4).alias("run")).agg(held.alias("held"))
        found = found.select("tree", "size", "run", F.col("held.digest").alias("digests")).checkpoint()
        runs = runs.union(found.select("tree", F.lit(level), "run", "digests"))
        above = F.sha2(F.array_join("digests", ""), 256).alias("digest")
        nodes = found.select("tree", F.ceil(F.col("size") / RUN).alias("size"), F.col("run").alias("place"), above)
        last = last.union(nodes.where("size = 1").select("tree", "digest"))
        largest, level = -(-largest // RUN), level + 1
    return runs, last


def fetched(blocks: DataFrame, runs: DataFrame) -> DataFrame:
    """``way``: the nodes that each block lacks, as the digests before and after its own in each run above it.

    ``blocks`` has ``tree``, ``size``, ``block``, ``top_place`` and
    ``top_size``. One node on the way up is the least that a level needs, and
    all leaves of a block share it.
    """

    def missing(tree: Column, node: str, size: str, first: int, over: int) -> DataFrame:
        level = F.explode(F.sequence(F.lit(first), F.lit(LEVELS))).alias("level")
        steps = blocks.select("tree", "block", tree.alias("_tree"), F.col(node).alias("_node"), F.col(size).alias("_size"), level)
        steps = steps.where(F.expr("_size > shiftleft(1L, 4 * level)"))
        return steps.select("tree", "block", "_tree", F.lit(over).alias("over"), "level", F.expr(f"shiftright(_node, 4 * (level - {first}))").alias("node"))

    asked = missing(F.col("tree"), "block", "size", INNER, 0).union(missing(F.lit(TOP), "top_place", "top_size", 0, 1))
    stored = runs.where((F.col("level") >= INNER) | (F.col("tree") == TOP)).withColumnRenamed("tree", "_tree")
    found = asked.withColumn("run", F.shiftright("node", 4)).join(stored, ["_tree", "level", "run"])
    before = F.expr(f"array_join(slice(digests, 1, int(node % {RUN})), '')").alias("before")
    after = F.expr(f"array_join(slice(digests, int(node % {RUN}) + 2, {RUN}), '')").alias("after")
    return found.groupBy("tree", "block").agg(F.array_sort(F.collect_list(F.struct("over", "level", before, after))).alias("way"))


def fold(digest: str, proof: list[tuple[str, str]]) -> str:
    """The root that a leaf leads to: in each run, what stands before and after the own node is hashed with it."""
    for before, after in proof:
        digest = sha256((before + digest + after).encode()).hexdigest()
    return digest


def expanded(leaves: list[str], size: int, way: list[tuple[str, str]]) -> list[list[tuple[str, str]]]:
    """The proof of every leaf of a block, whose tree has ``size`` leaves."""
    sides, nodes = [], leaves
    while size > 1 and len(sides) < INNER:
        row, above = [], []
        for at in range(0, len(nodes), RUN):
            run = "".join(nodes[at : at + RUN])
            row += [(run[:i], run[i + 64 :]) for i in range(0, len(run), 64)]
            above.append(sha256(run.encode()).hexdigest())
        sides.append(row)
        nodes, size = above, -(-size // RUN)
    return [[row[i >> 4 * level] for level, row in enumerate(sides)] + way for i in range(len(leaves))]


def with_proofs(docs: DataFrame, received: str = "text") -> DataFrame:
    """Every document's place in the manifest, its proof, and whether the text received still leads to the root.

    Columns: ``doc_id``, ``source``, ``leaf``, ``subroot`` (of the source),
    ``root``, ``proof`` (per run upwards the digests ``before`` and ``after``
    the own node), ``folded_root`` and ``verified``. ``received`` names the
    column with the texts to check, by default the published ones themselves.

    Rows with a null ``doc_id`` come first in their source, and those with the
    same one in order of their hash; a repeated row is a leaf each time. Null
    columns are hashed as such. An empty table has no root and no rows.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    source = F.col("source").cast("string")
    tree = F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("tree")
    hashed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), tree, leaf("text").alias("leaf"), leaf(received).alias("claim"))
    leaves = numbered(hashed.checkpoint(), "tree", ["doc_id", "leaf"]).checkpoint()
    runs, subroots = built(leaves.withColumnRenamed("leaf", "digest"))
    named = subroots.select(F.lit(TOP).alias("tree"), F.col("tree").alias("name"), "digest").checkpoint()
    tops = numbered(named, "tree", ["name"]).checkpoint()
    above, root = built(tops)
    known = tops.select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), F.col("place").alias("top_place"), F.col("size").alias("top_size"))
    known = known.crossJoin(F.broadcast(root.select(F.col("digest").alias("root"))))  # one row

    block = F.floor(F.col("place") / BLOCK).alias("block")
    blocks = leaves.where(F.col("place") % BLOCK == 0).select("tree", "size", block).join(known, "tree")
    held = F.array_sort(F.collect_list(F.struct("place", "doc_id", "leaf", "claim"))).alias("held")  # at most 4,096
    whole = leaves.groupBy("tree", block).agg(held).join(blocks, ["tree", "block"])
    whole = whole.join(fetched(blocks, runs.union(above)), ["tree", "block"], "left")

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                held, way = row["held"], [(x["before"], x["after"]) for x in row["way"] or ()]
                proofs = expanded([x["leaf"] for x in held], row["size"], way)
                for start in range(0, len(held), BATCH):
                    yield packed(row, held[start : start + BATCH], proofs[start : start + BATCH])

    def packed(row: dict, held: list[dict], proofs: list[list[tuple[str, str]]]) -> pa.RecordBatch:
        folded = [fold(x["claim"], proof) for x, proof in zip(held, proofs)]
        sides = [pa.array([step[i] for proof in proofs for step in proof], pa.string()) for i in (0, 1)]
        bounds = pa.array([i * len(proofs[0]) for i in range(len(proofs) + 1)], pa.int32())
        return pa.RecordBatch.from_pydict({
            "doc_id": pa.array([x["doc_id"] for x in held], pa.int64()),
            "source": pa.array([row["tree"][1:] if row["tree"] else None] * len(held), pa.string()),
            "leaf": [x["leaf"] for x in held],
            "subroot": [row["subroot"]] * len(held),
            "root": [row["root"]] * len(held),
            "proof": pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(sides, ["before", "after"])),
            "folded_root": folded,
            "verified": [x == row["root"] for x in folded],
        })

    schema = (
        "doc_id long, source string, leaf string, subroot string, root string, "
        "proof array<struct<before:string,after:string>>, folded_root string, verified boolean"
    )
    return whole.select("tree", "size", "held", "subroot", "root", "way").mapInArrow(expand, schema)
