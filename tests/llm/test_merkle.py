"""The manifest equals one built row by row, and every proof leads to its root unless the text was altered."""

from __future__ import annotations

from hashlib import sha256

import pytest

from courtside.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string, tree string, place int, size string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(row) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def walk(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The last node over a list, and the siblings of each on the way there."""
    beside, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, owned in enumerate(owners):
            run = range(i // 16 * 16, min(i // 16 * 16 + 16, len(nodes)))
            for o in owned:
                beside[o] += [nodes[j] for j in run if j != i]
        nodes = [digest("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
        owners = [sum(owners[i : i + 16], []) for i in range(0, len(owners), 16)]
    return nodes[0], beside


def expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r[:5]))) for s in sources]
    trees = [walk([leaf(r[:5]) for r in group]) for group in groups]
    root, tops = walk([subroot for subroot, _ in trees])
    return sorted(
        (
            (r[0], r[1], leaf(r[:5]), subroot, root, "".join(beside + top), r[4] == r[5])
            for group, (subroot, proofs), top in zip(groups, trees, tops)
            for r, beside in zip(group, proofs)
        ),
        key=str,
    )


def rows(counts: dict):
    made = [
        (i * 7 % 100_003, source, None if i % 5 == 0 else "en", i, None if i % 11 == 0 else f"Text é {i}", f"Text é {i}" if i % 11 else None)
        for source, count in counts.items()
        for i in range(count)
    ]
    return [(*r[:5], r[5] if i % 3 else (r[5] or "").upper()) for i, r in enumerate(made)]


@pytest.mark.parametrize("inner", [1, 3])
@pytest.mark.parametrize("counts", [{"a": 1}, {None: 3, "": 1, "b": 600, "Ü": 17, "a": 16}, {f"s{i}": 1 + i % 3 for i in range(40)}])
def test_equals_row_by_row(spark, monkeypatch, counts, inner):
    monkeypatch.setattr(merkle, "INNER", inner)
    monkeypatch.setattr(merkle, "BLOCK", 16**inner)
    made = rows(counts)
    odd = [(None, "a", None, None, None, None), (None, "a", None, None, None, None), (5, "a", "x", 1, "one", "one"), (5, "a", "x", 1, "two", "two")]
    made += odd if "b" in counts else []
    table = spark.createDataFrame([(*r, "x", 1, "y") for r in made], SCHEMA).repartition(5)
    found = merkle.with_proofs(table, received="received").collect()
    assert sorted(((*r[:5], "".join(p.before + p.after for p in r.proof), r.verified) for r in found), key=str) == expected(made)
    assert all((r.folded_root == r.root) == r.verified == (merkle.fold(r.leaf, r.proof) == r.root and r.verified) for r in found)


def test_untouched_and_empty_tables(spark):
    table = spark.createDataFrame([(*r, "x", 1, "y") for r in rows({"a": 5})], SCHEMA)
    assert merkle.with_proofs(table).where("verified").count() == 5
    assert merkle.with_proofs(table.limit(0)).count() == 0
