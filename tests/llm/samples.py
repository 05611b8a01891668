"""Small documents, made up for the tests, with odd rows among them."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_COLUMNS = "doc_id long, text string, lang string, source string, row string, key int, places int, mix int, keep int, topic int, n_words int"


def prose(seed: int, count: int, vocabulary: int = 400) -> list[str]:
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary)}{draw.choice(['', '', ',', '.', 'é'])}" for _ in range(count)]


def texts() -> list[str | None]:
    """Texts that share passages, exact and near copies, empty, null and very long ones."""
    shared, other = prose(1, 70), prose(2, 52)
    base = prose(3, 300)
    near = base[:150] + ["changed"] + base[151:]
    return [
        " ".join(prose(4, 40) + shared + prose(5, 30)),
        "\t".join(prose(6, 10) + shared[:60]) + "\n",
        " ".join(shared[10:] + other + prose(7, 5)),
        " ".join(base),
        " ".join(base),
        " ".join(near).upper(),
        " ".join(near),
        " ".join(["again"] * 130),
        " ".join(["again"] * 90),
        "",
        None,
        " \n ",
        "one",
        " ".join(other[:49]),
        " ".join(prose(8, 60_000, 9000) + other),
    ]


def documents(spark, rows: list[str | None] | None = None):
    rows = texts() if rows is None else rows
    odd = [(3 * i + 1, text, "en" if i % 2 else None, f"s{i % 3}", "r", i, None, 5, 6, 7, 8) for i, text in enumerate(rows)]
    return spark.createDataFrame(odd, ODD_COLUMNS).repartition(4)


def covered_words(words: list[list[str]], window: int = 50) -> list[list[bool]]:
    """Which words lie in a window of words that an earlier text has too, by trying them all."""
    seen: dict[tuple, int] = {}
    out = []
    for number, text in enumerate(words):
        gone = [False] * len(text)
        for start in range(len(text) - window + 1):
            if seen.setdefault(tuple(text[start : start + window]), number) < number:
                gone[start : start + window] = [True] * window
        out.append(gone)
    return out
