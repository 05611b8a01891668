"""Find phrases whose words stand together far more often than apart.

Phrases are counted in passes over the texts, each of which counts only what
the one before left possible: words, then pairs of frequent words, then longer
phrases in which every pair is frequent. These passes count hashes. Between
them travels a filter of bits, whose size has a fixed bound. Phrases that share
a hash or a bit can let a rare one through, which costs its counting and
changes no result: the last pass counts what is left by the words themselves.

Within a task, words get ids by their frequency, and a pair of ids is a cell
of a square table that is cut into tiles. A tile that many pairs fall into is
counted by direct address; the pairs of all others are sorted. The frequent
pairs are then ranked like words, and pairs of these are the longer phrases.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from courtside.llm.words import flat, mixed, pieces, span_hashes
from courtside.session import checkpoint_root
from courtside.sources.tables import read_table

#: Ids along each side of a tile, as a power of two, and the pairs from which it is counted by direct address.
TILE_BITS = 9
DENSE = 1 << (2 * TILE_BITS - 3)
#: Bits of a filter for each phrase in it, and the most bits of a filter (32 MB).
BITS_EACH = 16
MOST_BITS = 1 << 28
#: Bytes of text that are counted together.
PIECE_BYTES = 1 << 23
#: Words of text for each bucket of hashes.
BUCKET_WORDS = 1 << 20
NO_LANGUAGE = "und"
NAMED = "lang string, phrase string, count long"

#: What ends a piece of text, and what lies between words besides.
_BREAK = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
_GAP = _BREAK | np.isin(np.arange(256), [0x20, 0x09])
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)


class Words(NamedTuple):
    """The words of some texts in order, as ids by falling frequency, and which of them run on into the next."""

    ids: np.ndarray
    runs_on: np.ndarray
    names: pa.Array
    languages: pa.Array
    counts: np.ndarray


def ranked(codes: np.ndarray, kinds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids by falling frequency for codes below ``kinds``; the code of each id; and how often each occurs."""
    counts = np.bincount(codes, minlength=kinds)
    order = np.argsort(-counts, kind="stable")
    rank = np.empty(kinds, np.int64)
    rank[order] = np.arange(kinds)
    return rank[codes], order, counts[order]


def read_words(texts: pa.Array, languages: pa.Array) -> Words:
    """All words of the texts, in lower case; the same word in two languages is two."""
    data, offsets = flat(texts)
    solid = ~_GAP[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    first = np.flatnonzero(solid & (edge[:-1] | ~np.append(False, solid[:-1])))
    last = np.flatnonzero(solid & (edge[1:] | ~np.append(solid[1:], False))) + 1
    ends = np.concatenate([[0], np.cumsum(last - first)])
    names = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(ends), pa.py_buffer(_LOWER[data[solid]])).dictionary_encode()
    tongues = languages.fill_null(NO_LANGUAGE).dictionary_encode()
    text = np.searchsorted(offsets, first, "right") - 1
    size = max(1, len(names.dictionary))
    codes = tongues.indices.to_numpy()[text].astype(np.int64) * size + names.indices.to_numpy()
    codes, known = pd.factorize(codes)
    ids, order, counts = ranked(codes, len(known))
    known = known[order]
    breaks = np.concatenate([[0], np.cumsum(_BREAK[data])])
    runs_on = np.append((text[1:] == text[:-1]) & (breaks[first[1:]] == breaks[last[:-1]]), False)[: len(first)]
    return Words(ids, runs_on, names.dictionary.take(pa.array(known % size)), tongues.dictionary.take(pa.array(known // size)), counts)


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different pairs of ids, ascending, as two columns, and how often each occurs."""
    width = (int(max(left.max(), right.max())) >> TILE_BITS) + 1 if len(left) else 1
    tile = (left >> TILE_BITS) * width + (right >> TILE_BITS)
    low = (1 << TILE_BITS) - 1
    cell = ((left & low) << TILE_BITS) | (right & low)
    order = np.argsort(tile, kind="stable")
    held = tile[order]
    starts = np.flatnonzero(np.append(True, held[1:] != held[:-1])[: len(held)])
    sizes = np.diff(np.append(starts, len(held)))
    keys, counts = [], []
    for start, size in zip(starts[sizes >= DENSE].tolist(), sizes[sizes >= DENSE].tolist()):
        table = np.bincount(cell[order[start : start + size]])
        found = np.flatnonzero(table)
        keys.append((held[start] << 2 * TILE_BITS) + found)
        counts.append(table[found])
    sparse = order[np.repeat(sizes < DENSE, sizes)]
    found, often = np.unique((tile[sparse] << 2 * TILE_BITS) + cell[sparse], return_counts=True)
    keys, counts = np.concatenate([*keys, found]), np.concatenate([*counts, often])
    tile, cell = keys >> 2 * TILE_BITS, keys & ((1 << 2 * TILE_BITS) - 1)
    return (tile // width << TILE_BITS) | (cell >> TILE_BITS), (tile % width << TILE_BITS) | (cell & low), counts


def name_hashes(languages: pa.Array, names: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word and its language, the same in every task."""
    data, ends = flat(joined(languages.cast(pa.large_string()), names.cast(pa.large_string()), "\t"))
    return span_hashes(data, ends[:-1], ends[1:])


def joined(left: pa.Array, right: pa.Array, between: str = " ") -> pa.Array:
    return pc.binary_join_element_wise(left, right, pa.scalar(between, left.type))


def pair_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mixed(left * np.uint64(0x9E3779B97F4A7C15) + right)


def bit_filter(hashes: DataFrame) -> np.ndarray:
    """Bits that tell which hashes may be in the column ``hash``: never no for one that is.

    Their number grows with that of the hashes up to ``MOST_BITS``, so the
    filter can be sent to every task.
    """
    bits = min(MOST_BITS, 1 << (max(1024, BITS_EACH * hashes.count()) - 1).bit_length())
    at = F.shiftright(F.col("hash").bitwiseAND(F.lit(bits - 1)), 6).alias("at")
    found = hashes.groupBy(at).agg(F.expr("bit_or(shiftleft(1L, int(hash & 63)))").alias("word")).toArrow()  # at most MOST_BITS / 64 rows
    words = np.zeros(bits // 64, np.uint64)
    words[found["at"].to_numpy()] = found["word"].to_numpy().view(np.uint64)
    return words


def passes(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be one of those that the filter was made of."""
    at = hashes & np.uint64(64 * len(words) - 1)
    return (words[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def in_texts(docs: DataFrame, count: Callable[[Words], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """What ``count`` makes of the words of some megabytes of text at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, limit=PIECE_BYTES):
            words = read_words(piece.column("text"), piece.column("lang"))
            if len(words.ids):
                yield from count(words)

    return docs.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).mapInArrow(run, schema)


def named(languages: pa.Array, names: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    columns = [languages.cast(pa.string()), names.cast(pa.string()), pa.array(counts, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "count"])


def word_counts(docs: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase`` and ``count`` of the words that occur ``least`` times; a null phrase counts all words."""

    def count(words: Words) -> Iterator[pa.RecordBatch]:
        totals = pa.table({"lang": words.languages, "count": words.counts}).group_by("lang").aggregate([("count", "sum")]).combine_chunks()
        yield named(words.languages, words.names, words.counts)
        yield named(totals["lang"].chunk(0), pa.nulls(len(totals), pa.string()), totals["count_sum"].to_numpy())

    summed = in_texts(docs, count, NAMED).groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
    return summed.where((F.col("count") >= least) | F.col("phrase").isNull()).checkpoint()


def word_filter(words: DataFrame) -> np.ndarray:
    """A filter of the words in ``phrase``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = name_hashes(batch.column("lang"), batch.column("phrase")).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(hashes)], ["hash"])

    return bit_filter(words.select("lang", "phrase").mapInArrow(run, "hash long").checkpoint())


def frequent_hashes(docs: DataFrame, count: Callable[[Words], tuple[np.ndarray, np.ndarray]], least: int, buckets: int) -> np.ndarray:
    """A filter of the hashes that occur ``least`` times, from the hashes and counts that ``count`` finds.

    Hashes travel as their bucket, drawn from their upper half, and the lower
    half, packed in one value per bucket and some megabytes of text. Equal ones
    can stem from two phrases, which then count together.
    """

    def send(words: Words) -> Iterator[pa.RecordBatch]:
        hashes, counts = count(words)
        bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        names, starts = np.unique(bucket[order], return_index=True)
        cuts = pa.array(np.append(starts, len(order)) * 4, pa.int32()).buffers()[1]
        packed = [pa.Array.from_buffers(pa.binary(), len(names), [None, cuts, pa.py_buffer(x[order].astype(np.uint32))]) for x in (hashes, counts)]
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.int32()), *packed], ["bucket", "hashes", "counts"])

    def total(table: pa.Table) -> pa.Table:
        hashes, counts = (np.frombuffer(b"".join(table[c].to_pylist()), np.uint32) for c in ("hashes", "counts"))
        order = np.argsort(hashes)
        hashes = hashes[order]
        starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)])
        sums = np.add.reduceat(counts[order].astype(np.int64), starts) if len(starts) else starts
        return pa.table({"hash": hashes[starts[sums >= least]].astype(np.int64)})

    packed = in_texts(docs, send, "bucket int, hashes binary, counts binary")
    return bit_filter(packed.groupBy("bucket").applyInArrow(total, "hash long").checkpoint())


class Phrases(NamedTuple):
    """Pairs of words by falling frequency, and longer phrases as pairs of these: left, right, count and hash."""

    first: np.ndarray
    second: np.ndarray
    counts: np.ndarray
    longer: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def longer_phrases(words: Words, frequent: np.ndarray) -> Phrases:
    """The pairs that the filter ``frequent`` lets through, and the phrases of three and four words made of such pairs only."""
    hashes = name_hashes(words.languages, words.names)
    left, right = hashes[words.ids[:-1]], hashes[words.ids[1:]]
    at = np.flatnonzero(words.runs_on[:-1] & passes(frequent, pair_hashes(left, right)))
    codes, keys = pd.factorize(words.ids[at] << 32 | words.ids[at + 1])
    pairs = np.full(len(words.ids) + 2, -1)
    pairs[at], order, counts = ranked(codes, len(keys))
    first, second = keys[order] >> 32, keys[order] & 0xFFFFFFFF
    hashes = pair_hashes(hashes[first], hashes[second])
    longer = []
    for step in (1, 2):
        at = at[pairs[at + step] >= 0]
        left, right, often = count_pairs(pairs[at], pairs[at + step])
        longer.append((left, right, often, pair_hashes(hashes[left] + np.uint64(step), hashes[right])))
    return Phrases(first, second, counts, longer)


def phrase_counts(docs: DataFrame, words: DataFrame, least: int, buckets: int) -> DataFrame:
    """``lang``, ``phrase`` and ``count`` of the phrases of 2 to 4 words that occur ``least`` times, as ``words`` do."""
    share = docs.sparkSession.sparkContext.broadcast
    known = share(word_filter(words))

    def of_pairs(words: Words) -> tuple[np.ndarray, np.ndarray]:
        hashes = name_hashes(words.languages, words.names)
        frequent = passes(known.value, hashes)[words.ids]
        at = np.flatnonzero(words.runs_on[:-1] & frequent[:-1] & frequent[1:])
        left, right, counts = count_pairs(words.ids[at], words.ids[at + 1])
        return pair_hashes(hashes[left], hashes[right]), counts

    pairs = share(frequent_hashes(docs, of_pairs, least, buckets))

    def of_longer(words: Words) -> tuple[np.ndarray, np.ndarray]:
        found = longer_phrases(words, pairs.value).longer
        return np.concatenate([x[3] for x in found]), np.concatenate([x[2] for x in found])

    longer = share(frequent_hashes(docs, of_longer, least, buckets))

    def count(words: Words) -> Iterator[pa.RecordBatch]:
        found = longer_phrases(words, pairs.value)
        languages = words.languages.take(pa.array(found.first))
        second = words.names.take(pa.array(found.second))
        names = joined(words.names.take(pa.array(found.first)), second)
        yield named(languages, names, found.counts)
        for (left, right, counts, hashes), ends in zip(found.longer, (second, names)):
            keep = passes(longer.value, hashes)
            left, right = pa.array(left[keep]), pa.array(right[keep])
            yield named(languages.take(left), joined(names.take(left), ends.take(right)), counts[keep])

    summed = in_texts(docs, count, NAMED).groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
    return summed.where(F.col("count") >= least).checkpoint()


def weakest_cut(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """``phrases`` with ``cut``: the lowest ``score`` over all cuts in two, and the counts ``l`` and ``r`` of its parts."""
    known = words.select("lang", F.col("phrase").alias("part"), F.col("count").alias("f"))
    known = known.union(phrases.select("lang", "phrase", "count"))
    split = F.split("phrase", " ")
    parts = F.expr(
        "flatten(transform(sequence(1, size(w) - 1), k -> array("
        "struct(k, true AS head, array_join(slice(w, 1, k), ' ') AS part), struct(k, false AS head, array_join(slice(w, k + 1, size(w)), ' ') AS part))))"
    )
    rows = phrases.withColumn("w", split).select("lang", "phrase", "count", F.inline(parts)).join(known, ["lang", "part"])
    sides = [F.max(F.when((F.col("k") == k) & (F.col("head") == head), F.col("f"))).alias(f"{side}{k}") for k in (1, 2, 3) for head, side in ((True, "l"), (False, "r"))]
    # Decimals hold products beyond 64 bits.
    scores = [F.expr(f"if(l{k} IS NULL, NULL, struct(2000000BD * count DIV (l{k} + r{k}) AS score, {k} AS k, l{k} AS l, r{k} AS r))") for k in (1, 2, 3)]
    return rows.groupBy("lang", "phrase", "count").agg(*sides).select("lang", "phrase", "count", F.array_min(F.array_compact(F.array(*scores))).alias("cut"))


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, absorbed: int = 80) -> DataFrame:
    """The phrases of 2 to 4 words of each language whose words belong together most.

    Texts are put in lower case (A-Z) and cut at punctuation and line ends; a
    phrase lies within one piece. A phrase that occurs ``least`` times scores
    2,000,000 a / (l + r), where a is how often it occurs, and l and r how often
    the two parts do into which its weakest cut divides it. One that lies in a
    longer such phrase, which occurs in ``absorbed`` percent of its places at
    least, is left to that one.

    Columns: ``lang`` (null is "und"), ``rank``, ``phrase``, ``a``, ``l``,
    ``r``, ``n`` (words of the language) and ``score``. Ties go to the more
    frequent phrase, then to the smaller one by its bytes. Null texts are
    empty, and repeated rows count each time.
    """
    checkpoint_root(docs.sparkSession)
    found = word_counts(docs, least)
    words = found.where("phrase IS NOT NULL")
    totals = found.where("phrase IS NULL").select("lang", F.col("count").alias("n"))
    buckets = int(totals.agg(F.sum("n")).first()[0] or 0) // BUCKET_WORDS + 16
    phrases = phrase_counts(docs, words, least, buckets)
    inside = F.expr(
        "flatten(transform(sequence(2, size(w) - 1), n -> transform(sequence(1, size(w) - n + 1), i -> array_join(slice(w, i, n), ' '))))"
    )
    longer = phrases.withColumn("w", F.split("phrase", " ")).where("size(w) > 2").select("lang", F.explode(inside).alias("phrase"), "count")
    longer = longer.groupBy("lang", "phrase").agg(F.max("count").alias("longer"))
    own = weakest_cut(phrases, words).join(longer, ["lang", "phrase"], "left").where(f"longer IS NULL OR 100BD * longer < {absorbed}BD * count")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("count"), "phrase")
    best = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("count").alias("a"), "cut.l", "cut.r", "n", "cut.score"
    )


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of every language in ``documents``."""
    return collocations(read_table(spark, root, "documents"), least=30, top=2000)
