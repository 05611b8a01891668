"""Near-duplicate documents by SimHash, found with a self-join of binary tries.

Fingerprints that differ in few bits agree on some of a few bit blocks. For
each choice of blocks that may agree, the fingerprints are dealt out by those
blocks, and within a deal a binary trie over the other bits is joined with
itself: pairs of trie nodes are followed downwards together, their differing
bits add up, and a pair ends once they exceed the budget.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from courtside.llm.components import connected_components
from courtside.llm.words import pieces, split
from courtside.session import checkpoint_root
from courtside.sources.tables import read_table

BITS = 64
TILE = 1 << 16
FRONT = 1 << 20


def fingerprint(text: bytes, first: np.ndarray, last: np.ndarray, shingle: int) -> int:
    """SimHash of the words of ``text`` (joined by single bytes) from 64-bit hashes of its shingles."""
    if not len(first):
        return 0
    size = min(shingle, len(first))
    starts, ends = first[: len(first) - size + 1].tolist(), last[size - 1 :].tolist()
    ones = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), 1 << 14):
        hashes = [digest(text[a:b], 42) for a, b in zip(starts[at : at + (1 << 14)], ends[at : at + (1 << 14)])]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 4, coded: bool = False) -> DataFrame:
    """``doc_id`` and the SimHash of each whole text, as a signed long ``print``; if ``coded``, a hash ``code`` of the text too.

    A-Z are lower-cased, shingles are ``shingle`` consecutive words joined by
    one space (the whole text if it has fewer), and a bit is set if over half
    of the shingles' hashes have it. A null text or one without words gets 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = split(batch.column("text"))
            # Each word is followed by exactly one space in the joined text.
            lengths = words.last - words.first
            last = np.cumsum(lengths + 1) - 1
            first = last - lengths
            keep = np.repeat(words.first - first, lengths + 1) + np.arange(int(last[-1]) + 1 if len(last) else 0)
            joined = np.append(words.data, np.uint8(32))[np.minimum(keep, len(words.data))]
            joined[last] = 32
            joined = joined.tobytes().lower()
            out = np.array(
                [fingerprint(joined, first[a:b], last[a:b], shingle) for a, b in zip(words.bounds, words.bounds[1:])], np.uint64
            )
            columns = {"doc_id": batch.column("doc_id").cast(pa.int64()), "print": pa.array(out.view(np.int64))}
            yield pa.RecordBatch.from_pydict(columns | ({"code": batch.column("code")} if coded else {}))

    code = [F.xxhash64("text").alias("code")] if coded else []
    return docs.select("doc_id", "text", *code).mapInArrow(run, "doc_id long, print long" + ", code long" * coded)


def near_pairs(values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all of the sorted distinct ``values`` that differ in at most ``distance`` bits.

    The trie is implicit: a node is a run of the sorted values, split at each
    bit. Node pairs whose values are connected already are dropped, so that a
    dense cluster yields a spanning set of links and not all its pairs.
    """
    count = len(values)
    label = np.arange(count)
    found: list[tuple[np.ndarray, np.ndarray]] = []

    def link(a: np.ndarray, b: np.ndarray) -> None:
        """Record links that join two groups, and merge these."""
        nonlocal label
        while len(a):
            x, y = label[a], label[b]
            fresh = x != y
            a, b, x, y = a[fresh], b[fresh], x[fresh], y[fresh]
            if not len(a):
                return
            high, low = np.maximum(x, y), np.minimum(x, y)
            _, pick = np.unique(high, return_index=True)  # each group joins one smaller group: no cycles
            found.append((a[pick], b[pick]))
            parent = np.arange(count)
            parent[high[pick]] = low[pick]
            while (parent[parent] != parent).any():
                parent = parent[parent]
            label = parent[label]

    near = np.flatnonzero(np.bitwise_count(values[1:] ^ values[:-1]) <= distance)
    link(near, near + 1)
    zeros: dict[int, np.ndarray] = {}

    def halves(low: np.ndarray, high: np.ndarray, bit: int) -> np.ndarray:
        """Where the values with this bit begin in each run."""
        if bit not in zeros:
            zeros[bit] = np.concatenate([[0], np.cumsum((values >> np.uint64(BITS - 1 - bit)) & np.uint64(1) == 0)])
        return low + zeros[bit][high] - zeros[bit][low]

    start = np.array([0]), np.array([count]), np.array([0]), np.array([count]), np.array([0])
    stack = [(0, start)] if count > 1 else []
    while stack:
        bit, (al, ah, bl, bh, errors) = stack.pop()
        # Runs that lie in one known group need no further links among each other.
        change = np.append(np.flatnonzero(label[1:] != label[:-1]) + 1, count)
        end = change[np.searchsorted(change, np.arange(count), "right")]
        known = (label[al] == label[bl]) & (end[al] >= ah) & (end[bl] >= bh)
        al, ah, bl, bh, errors = (x[~known] for x in (al, ah, bl, bh, errors))
        single = (ah - al == 1) & (bh - bl == 1)
        a, b = al[single], bl[single]
        close = np.bitwise_count(values[a] ^ values[b]) <= distance
        link(a[close], b[close])
        al, ah, bl, bh, errors = (x[~single] for x in (al, ah, bl, bh, errors))
        if not len(al) or bit == BITS:
            continue
        if len(al) > FRONT:
            half = len(al) // 2
            stack += [(bit, tuple(x[half:] for x in (al, ah, bl, bh, errors))), (bit, tuple(x[:half] for x in (al, ah, bl, bh, errors)))]
            continue
        am, bm = halves(al, ah, bit), halves(bl, bh, bit)
        cross = al != bl
        parts = [
            (al, am, bl, bm, errors),
            (am, ah, bm, bh, errors),
            (al, am, bm, bh, errors + 1),
            tuple(x[cross] for x in (am, ah, bl, bm, errors + 1)),
        ]
        al, ah, bl, bh, errors = (np.concatenate(x) for x in zip(*parts))
        live = (ah > al) & (bh > bl) & (errors <= distance) & ((al != bl) | (ah - al > 1))
        stack.append((bit + 1, tuple(x[live] for x in (al, ah, bl, bh, errors))))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def near_links(prints: DataFrame, distance: int = 4, tile: int = TILE) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``print`` values within ``distance`` bits.

    The bits are cut into ``distance`` + 2 blocks. Two values within the
    distance agree on at least two of them, so they meet in the deal of some
    pair of blocks. A deal's group of over ``tile`` values is cut into tiles
    by hash, and every two tiles meet in a task of their own: a hot group is
    spread over many tasks and none of its pairs is lost.
    """
    blocks = distance + 2
    if blocks > 16:
        raise ValueError("distance must be at most 14 bits")
    cuts = [round(i * BITS / blocks) for i in range(blocks + 1)]
    masks = [((1 << (b - a)) - 1) << (BITS - b) for a, b in zip(cuts, cuts[1:])]
    deals = [masks[i] | masks[j] for i, j in combinations(range(blocks), 2)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in deals]
    dealt = prints.where("print is not null").select("print").distinct().select(
        "print", F.posexplode(F.array(*(F.col("print").bitwiseAND(F.lit(m)) for m in signed))).alias("deal", "key")
    )
    sizes = dealt.groupBy("deal", "key").agg(F.count("*").alias("n")).where("n > 1")
    tiles = F.ceil(F.col("n") / tile).cast("int")
    own = F.pmod(F.xxhash64("print"), F.col("tiles")).cast("int")
    dealt = dealt.join(sizes, ["deal", "key"]).withColumn("tiles", tiles).withColumn("own", own)
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    dealt = dealt.select("print", "deal", "key", "own", other.alias("other"))
    cell = F.xxhash64("deal", "key", F.least("own", "other"), F.greatest("own", "other")).alias("cell")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(cells: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            edges = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
            ends = np.append(edges[1:], len(cells))
            out = [np.zeros((0, 2), np.uint64)]
            pairs = edges[ends - edges == 2]  # most groups are two values, compared at once
            close = pairs[np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= distance]
            out.append(np.stack([values[close], values[close + 1]], 1))
            for a, b in zip(edges[ends - edges > 2], ends[ends - edges > 2]):
                group = np.unique(values[a:b])
                x, y = near_pairs(group, distance)
                out.append(np.stack([group[x], group[y]], 1))
            rows = np.concatenate(out).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(rows[:, 0].copy()), pa.array(rows[:, 1].copy())], ["a", "b"])

        held: list[np.ndarray] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(2)]))
            if held[0][0, 0] == held[-1][0, -1]:
                continue  # one group so far
            rows = np.concatenate(held, axis=1)
            cut = int(np.flatnonzero(rows[0] != rows[0, -1])[-1]) + 1
            yield links(rows[0, :cut], rows[1, :cut].view(np.uint64))
            held = [rows[:, cut:]]
        if held:
            rows = np.concatenate(held, axis=1)
            yield links(rows[0], rows[1].view(np.uint64))

    cells = dealt.select(cell, "print").repartition("cell").sortWithinPartitions("cell", "print")
    return cells.mapInArrow(run, "a long, b long").distinct()


def _grouped(prints: DataFrame, distance: int) -> DataFrame:
    """Add to fingerprints the ``root`` of their group, and its ``component_id``."""
    first = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    groups = connected_components(near_links(first, distance)).withColumnRenamed("node", "print")
    first = first.join(groups, "print", "left").withColumn("root", F.coalesce("root", "print"))
    lowest = first.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(first.join(lowest, "root").select("print", "root", "component_id"), "print")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row per document with its fingerprint and its group of near duplicates.

    Documents whose fingerprints differ in at most ``distance`` bits are
    linked, and ``component_id`` is the smallest ``doc_id`` reachable over
    links. Texts without words share fingerprint zero and are linked like any
    other. A row with a null ``doc_id`` takes part but never names a group; a
    group without any id has a null ``component_id``.
    """
    checkpoint_root(docs.sparkSession)
    return _grouped(fingerprints(docs, shingle).checkpoint(), distance).select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """The documents less all but the first of each group of near duplicates.

    The first row has the smallest ``doc_id``, and among rows that share it the
    smallest hash of the text. Of several rows with the same id and text one
    stays. Different texts under one id are judged apart: a unique one stays
    if another is a copy. Rows with a null ``doc_id`` can't be told apart and
    stay.
    """
    checkpoint_root(docs.sparkSession)
    rows = _grouped(fingerprints(docs, shingle, coded=True).checkpoint(), distance)
    heads = rows.where("doc_id = component_id").groupBy("root", "doc_id", "code").agg(F.count("*").alias("n"))
    several = heads.groupBy("root").agg(F.min("code").alias("best"), F.sum("n").alias("total")).where("total > 1")
    repeated = heads.join(several, "root").select("doc_id", "code", (F.col("code") == F.col("best")).alias("stays"), "n")
    copies = rows.where("doc_id <> component_id").select("doc_id", "code", F.lit(False).alias("stays"))
    # Rows that are there several times leave with the copies, and one of each comes back.
    gone = copies.union(repeated.where("not stays or n > 1").select("doc_id", "code", "stays")).checkpoint()
    keyed = docs.select(F.struct(*(f"`{c}`" for c in docs.columns)).alias("row"), "doc_id", F.xxhash64("text").alias("code"))
    once = keyed.join(gone.where("stays"), ["doc_id", "code"], "left_semi").dropDuplicates(["doc_id", "code"])
    return keyed.join(gone, ["doc_id", "code"], "left_anti").unionByName(once).select("row.*")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 4-word shingles, at most 4 differing bits."""
    return near_duplicates(read_table(spark, root, "documents"), shingle=4, distance=4)
