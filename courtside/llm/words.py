"""Words of whole texts as NumPy arrays: where they lie, their hashes, and hashes of word windows.

A word is a run of bytes other than the space and the controls 0x09-0x0D.
Texts are handled in pieces of a few megabytes, so memory does not follow the
size of an Arrow batch; a single longer text is a piece of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 22
WORD_BASE = 0x9E3779B97F4A7C15
WINDOW_BASE = 0xC2B2AE3D27D4EB4F

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: All of ASCII but letters and digits.
MARKS = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


class Words(NamedTuple):
    """``first`` and ``last`` bound every word in ``data``; words ``bounds[i]`` to ``bounds[i + 1]`` are text i's."""

    data: np.ndarray
    first: np.ndarray
    last: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices whose texts together hold at most ``limit`` bytes (or one longer text)."""
    for batch in batches:
        texts = batch.column(column)
        sizes = np.cumsum([0, *(np.diff(_offsets(texts)))]) if len(texts) else np.zeros(1, int)
        start = 0
        while start < len(texts):
            end = max(start + 1, int(np.searchsorted(sizes, sizes[start] + limit, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def _offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each begins (and the last ends); a null text is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = _offsets(texts)
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split(texts: pa.Array, gaps: np.ndarray = _SPACE) -> Words:
    """Find the words of every text, which are what lies between the bytes that ``gaps`` marks; a null text has none."""
    data, offsets = flat(texts)
    solid = ~gaps[data]
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1]
    closes[:-1] &= ~solid[1:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    opens[edges] = solid[edges]
    closes[edges - 1] = solid[edges - 1]
    first, last = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, first, last, np.searchsorted(first, offsets), offsets)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``count`` powers of an odd base modulo 2**64, and their inverses."""
    have = _powers.get(base)
    if have is None or len(have[0]) < count:
        size = max(count, 1 << 16)
        made = []
        for factor in (base, pow(base, -1, 1 << 64)):
            row = np.full(size, factor, np.uint64)
            row[0] = 1
            made.append(np.multiply.accumulate(row))
        have = made[0], made[1]
        if size <= 2 * PIECE_BYTES:
            _powers[base] = have
    return have[0][:count], have[1][:count]


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of every word's bytes."""
    return span_hashes(words.data, words.first, words.last)


def span_hashes(data: np.ndarray, firsts: np.ndarray, lasts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans ascend and don't overlap."""
    out = np.empty(len(firsts), np.uint64)
    start = 0
    while start < len(out):
        begin = firsts[start]
        end = max(start + 1, int(np.searchsorted(lasts, begin + PIECE_BYTES // 4, "right")))
        span = data[begin : lasts[end - 1]]
        up, down = powers(WORD_BASE, len(span) + 1)
        sums = np.zeros(len(span) + 1, np.uint64)
        np.cumsum((span.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
        first, last = firsts[start:end] - begin, lasts[start:end] - begin
        out[start:end] = (sums[last] - sums[first]) * down[first]
        start = end
    return mixed(out)


def window_hashes(hashes: np.ndarray, size: int, base: int = WINDOW_BASE) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive words (those that cross from text to text included)."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    up, down = powers(base, len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[:-1], out=sums[1:])
    return mixed((sums[size:] - sums[:-size]) * down[: len(hashes) - size + 1])


def within(bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the windows that lie within one text, and the text of each."""
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    starts = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + bounds[text]
    return starts, text


def sliding(values: np.ndarray, size: int, pick: np.ufunc = np.minimum) -> np.ndarray:
    """The least (or what ``pick`` chooses) of every ``size`` consecutive values."""
    if len(values) < size:
        return values[:0]
    reach = 1
    while 2 * reach <= size:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return pick(values[: len(values) - (size - reach)], values[size - reach :]) if size > reach else values
