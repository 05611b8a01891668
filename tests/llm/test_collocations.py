"""Phrases and their scores equal those counted one by one."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from courtside.llm import collocations as co


def expected(rows, least, top, absorbed=80):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + n]) for n in (1, 2, 3, 4) for i in range(len(words) - n + 1))
    known = {p: c for p, c in counts.items() if len(p) > 2 and c >= least}
    out = []
    for phrase, a in known.items():
        lang, *words = phrase
        cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
        if not any(
            len(p) > len(phrase) and p[0] == lang and 100 * c >= absorbed * a and any(p[i : i + len(words)] == tuple(words) for i in range(1, len(p)))
            for p, c in known.items()
        ):
            out.append((lang, -score, -a, " ".join(words).encode(), l, r))
    ranked = []
    for lang in totals:
        for rank, (_, score, a, phrase, l, r) in enumerate(sorted(x for x in out if x[0] == lang)[:top], 1):
            ranked.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(ranked)


def texts(seed: int, count: int):
    draw = random.Random(seed)
    bits = ["New York City", "in spite of", "the", "a", "red herring", "é", "Éa ou", "\t", "x,", "end.\n", "the end", "new", "\x0bof", " "]
    return [(draw.choice(["en", "en", "de", None, "und"]), " ".join(draw.choices(bits, k=draw.randrange(60)))) for _ in range(count)]


@pytest.mark.parametrize("least, top, dense", [(3, 1000, 1), (12, 7, 1 << 15)])
def test_equals_counting_one_by_one(spark, monkeypatch, least, top, dense):
    monkeypatch.setattr(co, "DENSE", dense)
    monkeypatch.setattr(co, "TILE_BITS", 2)
    rows = [*texts(least, 150), ("en", None), ("fr", ""), ("it", " . "), ("en", "same " * 500), ("de", "NEW york")]
    table = spark.createDataFrame([(i, *r, 1, "w") for i, r in enumerate(rows)], "doc_id long, lang string, text string, count int, phrase string")
    found = co.collocations(table.repartition(4), least=least, top=top)
    assert sorted(map(tuple, found.collect())) == expected(rows, least, top)


def test_full_filter_changes_no_result(spark, monkeypatch):
    monkeypatch.setattr(co, "MOST_BITS", 64)
    rows = texts(5, 200)
    found = co.collocations(spark.createDataFrame(rows, "lang string, text string"), least=5)
    assert sorted(map(tuple, found.collect())) == expected(rows, 5, 2000)


def test_empty_table(spark):
    assert co.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_pairs_in_tiles():
    draw = np.random.default_rng(1)
    left, right = (draw.zipf(1.3, 200_000).clip(1, 5000) - 1 for _ in range(2))
    found = co.count_pairs(left, right)
    assert dict(zip(zip(*map(np.ndarray.tolist, found[:2])), found[2].tolist())) == Counter(zip(left.tolist(), right.tolist()))
