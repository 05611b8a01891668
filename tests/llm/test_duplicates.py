"""Near duplicates and repeated passages against brute force."""

from __future__ import annotations

from itertools import combinations, groupby

import numpy as np
import pytest
import xxhash

from courtside.llm.components import connected_components
from courtside.llm.shared_words import copied, pack, unpack
from courtside.llm.simhash_dedup import near_duplicates, near_links, without_near_duplicates
from courtside.llm.substring_dedup import cut_repeats
from courtside.llm.suffix_dedup import repeated_passages
from tests.llm.samples import WORD, covered_words, documents, prose, texts


def fingerprint(text: str | None) -> int:
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))


def roots(values: list[int], distance: int = 4) -> list[int]:
    group = list(range(len(values)))
    for a, b in combinations(range(len(values)), 2):
        if (values[a] ^ values[b]).bit_count() <= distance:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    return group


def test_near_duplicates(spark):
    found = sorted(near_duplicates(documents(spark)).collect())
    prints = [fingerprint(text) for text in texts()]
    assert [r.fingerprint for r in found] == [f"{p:016x}" for p in prints]
    assert [r.component_id for r in found] == [3 * g + 1 for g in roots(prints)]
    kept = without_near_duplicates(documents(spark))
    assert sorted(r.doc_id for r in kept.collect()) == sorted({3 * g + 1 for g in roots(prints)})
    assert kept.columns == documents(spark).columns


def test_hot_groups_are_tiled_without_losing_links(spark):
    draw = np.random.default_rng(5)
    values = {int(v) for v in draw.integers(0, 1 << 20, 60)}
    values |= {v ^ (1 << int(b)) ^ (1 << int(c)) for v in list(values)[:30] for b, c in draw.integers(0, 63, (3, 2))}
    prints = sorted(values)
    table = spark.createDataFrame([(v,) for v in prints], "print long")
    found = {r.node: r.root for r in connected_components(near_links(table, 4, tile=7)).collect()}
    assert [found.get(v, v) for v in prints] == [prints[g] for g in roots(prints)]


def test_repeated_passages_are_cut(spark):
    docs = documents(spark)
    found = sorted(cut_repeats(docs).collect(), key=lambda r: r.doc_id)
    words = [WORD.findall(text or "") for text in texts()]
    for row, text, word, gone in zip(found, texts(), words, covered_words(words), strict=True):
        assert (row.n_words, row.n_removed) == (len(word), sum(gone))
        assert WORD.findall(row.text or "") == [w for w, g in zip(word, gone) if not g]
        assert (row.text is None) == (text is None) and (sum(gone) or row.text == text)
        assert row.row == "r"


def test_repeated_passages_are_listed(spark):
    expected = set()
    for number, gone in enumerate(covered_words([WORD.findall(text or "") for text in texts()])):
        at = 0
        for repeated, run in groupby(gone):
            size = len(list(run))
            if repeated:
                expected.add((3 * number + 1, at, size))
            at += size
    assert {tuple(r) for r in repeated_passages(documents(spark)).collect()} == expected


def test_near_duplicates_under_repeated_ids(spark):
    one, two, three = (" ".join(prose(seed, 80)) for seed in (21, 22, 23))
    rows = [(1, one), (1, one), (1, one), (2, two), (3, two), (3, three), (4, three.replace("w", "W")), (5, None), (None, one)]
    kept = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, one), (2, two), (3, three), (5, None), (None, one)], key=str)


@pytest.mark.parametrize("operator", [near_duplicates, cut_repeats, repeated_passages])
def test_empty_tables_and_rows_without_ids(spark, operator):
    docs = documents(spark)
    assert operator(docs.limit(0)).count() == 0
    nameless = docs.selectExpr("cast(null as long) as doc_id", "text")
    assert operator(nameless).count() == (0 if operator is repeated_passages else len(texts()))


def test_cut_keeps_texts_apart_that_share_an_id(spark):
    shared, rows = prose(1, 60), [prose(i, 100, 9000) for i in (11, 12, 13)]
    table = [
        (1, 5, "first " + " ".join(shared), 0),
        (2, 6, " ".join(rows[0]), 1),
        (2, 7, " ".join(["own", *shared, "end"]), 2),
        (2, 7, " ".join(["own", *shared, "end"]), 2),
        (3, 8, " ".join(rows[1]), 3),
        (None, 9, " ".join(shared), 4),
    ]
    docs = spark.createDataFrame(table, "doc_id long, n_words int, text string, n_removed string").repartition(3)
    found = cut_repeats(docs, counts=("total", "gone"))
    assert found.columns == ["doc_id", "n_words", "text", "n_removed", "total", "gone"]
    got = sorted((r.n_words, r.doc_id, r.n_removed, r.total, r.gone, r.text) for r in found.collect())
    cut = (7, 2, "2", 62, 60, "own end")
    assert got == [(5, 1, "0", 61, 0, table[0][2]), (6, 2, "1", 100, 0, table[1][2]), cut, cut, (8, 3, "3", 100, 0, table[4][2]), (9, None, "4", 60, 0, table[5][2])]


def test_counts_replace_columns_of_their_name(spark):
    docs = spark.createDataFrame([("x", 1, "a b", "y")], "n_words string, doc_id long, text string, n_removed string")
    found = cut_repeats(docs)
    assert [tuple(r) for r in found.collect()] == [(1, "a b", 2, 0)] and found.columns == ["doc_id", "text", "n_words", "n_removed"]


def test_passages_are_listed_per_text_of_a_shared_id(spark):
    shared, other = prose(1, 60), prose(2, 55)
    rows = [
        (1, " ".join(["first", *shared])),
        (2, " ".join(prose(3, 70, 9000))),
        (2, " ".join(["own", *shared, "end"])),
        (2, " ".join(["own", *shared, "end"])),
        (3, " ".join([*other, "x"])),
        (3, " ".join(["a", "b", *other])),
        (None, " ".join(shared)),
    ]
    found = sorted(map(tuple, repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()))
    assert found[0] == (2, 1, 60)
    assert found[1:] in ([(3, 0, 55)], [(3, 2, 55)])  # the later of the two texts, by their hashes


def test_windows_with_partly_equal_hashes_are_told_apart():
    hashes = np.array([[7, 1, 5], [7, 2, 5], [7, 1, 5], [8, 1, 5], [7, 2, 5]], np.uint32)
    later, first = copied(hashes, np.array([1, 2, 3, 4, 5]), True)
    assert later.tolist() == [False, False, True, False, True] and (first == ~later).all()
    docs, places = np.array([1, 1, 2, 2, 9]), np.array([0, 4, 3, 300, 1])
    for values in (hashes, hashes[:, 0], hashes[:, 1].astype(np.uint64)):
        for sent, got in zip((values, docs, places), unpack(pack(values, docs, places)), strict=True):
            assert np.array_equal(sent, got)
