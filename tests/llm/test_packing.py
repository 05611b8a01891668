"""Packed sequences hold every token of every document once."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from courtside.llm.packing import best_cuts, pack
from tests.llm.samples import documents, texts


def test_round_trip(spark):
    rows = [*texts(), "<|endoftext|> a  b c \U0001f600"]
    found = pack(documents(spark, rows), length=128).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in enumerate(rows):
        pieces = found[found.doc_id == 3 * i + 1].sort_values("start")
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(b"".join(pieces.ids), "<u4").tolist() == ids
        assert pieces.start.tolist() == [0, *pieces.length.cumsum().tolist()[:-1]] and set(pieces.doc_tokens) == {len(ids)}
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum().tolist()[:-1]] and sequence.length.sum() <= 128


def test_empty_table(spark):
    assert pack(documents(spark).limit(0)).count() == 0


def _cost(size: int, length: int) -> int:
    return 0 if size & (size - 1) == 0 else length - size


@pytest.mark.parametrize("length", [16, 64, 100])
def test_no_other_cuts_cost_less(length):
    draw = np.random.default_rng(length)
    for _ in range(300):
        places = np.concatenate([[0], np.cumsum(draw.integers(1, length // 3, draw.integers(1, 40)))])
        costs = draw.choice([0, 2, 8], len(places))
        least = [0]
        for end in range(1, len(places)):
            sizes = places[end] - places[:end]
            least.append(costs[end] + min(least[i] + _cost(int(n), length) for i, n in enumerate(sizes) if n <= length))
        cuts = best_cuts(places, costs, length)
        assert cuts[0] == 0 and cuts[-1] == places[-1] and max(np.diff(cuts)) <= length
        paid = sum(_cost(int(n), length) for n in np.diff(cuts)) + costs[np.searchsorted(places, cuts[1:])].sum()
        assert paid == least[-1]
