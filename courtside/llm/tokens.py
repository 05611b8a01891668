"""Token ids of whole texts with a byte-level BPE vocabulary; each distinct word is encoded once."""

from __future__ import annotations

import base64
import os

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken

from courtside.llm.words import flat, span_hashes

#: How this vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
SPACE = 0x20


def default_ranks() -> str:
    """Rank file of the default vocabulary, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class Tokenizer:
    """Encodes columns of texts.

    The vocabulary never merges across a space that follows a character other
    than white space, so a text may be cut before each such space, and its ids
    are those of the parts one after another.
    """

    def __init__(self, ranks_path: str):
        with open(ranks_path, "rb") as file:
            pairs = map(bytes.split, file)
            ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.encoding = tiktoken.Encoding("parts", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
        #: Ids that end a sentence or line, and ids that start with a space.
        self.closes, self.leads = np.zeros(len(ranks) + 1, bool), np.zeros(len(ranks) + 1, bool)
        for token, rank in ranks.items():
            self.closes[rank] = token[-1:] in (b".", b"!", b"?", b"\n")
            self.leads[rank] = token[:1] == b" "

    def _ids(self, text: bytes) -> np.ndarray:
        words = text.decode()
        if END_OF_TEXT in words:
            return np.array(self.encoding.encode(words, allowed_special="all"), np.uint32)
        return np.array(self.encoding.encode_ordinary(words), np.uint32)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by ``end_id``, and the number of ids of each text."""
        data, offsets = flat(texts)
        cuts = np.flatnonzero(data == SPACE)
        cuts = cuts[cuts >= 2]
        before, second = data[cuts - 1], data[cuts - 2]
        # The last bytes of white space beyond ASCII; three-byte characters with such a middle byte are let be.
        wide = (before >= 0x80) & (((second == 0xC2) & ((before == 0x85) | (before == 0xA0))) | np.isin(second, (0x80, 0x81, 0x9A)))
        marks = np.zeros(len(data) + 1, bool)
        marks[cuts[(before > SPACE) & ~wide]] = True
        marks[offsets] = True
        first = np.flatnonzero(marks)
        last = first[1:]
        first = first[:-1]
        codes, known = pd.factorize(span_hashes(data, first, last))
        sample = np.empty(len(known), np.int64)
        sample[codes[::-1]] = np.arange(len(codes))[::-1]
        first, last = first[sample], last[sample]
        # Parts with one space, at their start, are encoded together: the ids that start with a space tell them apart.
        spaces = np.concatenate([[0], np.cumsum(data == SPACE, dtype=np.int32)])
        plain = (data[first] == SPACE) & (spaces[last] - spaces[first] == 1)
        raw = data.tobytes()
        joined = b"".join([raw[a:b] for a, b in zip(first[plain].tolist(), last[plain].tolist())])
        ids = self._ids(joined)
        starts = np.flatnonzero(self.leads[ids])
        if len(starts) != plain.sum():
            plain[:], ids, starts = False, ids[:0], starts[:0]
        others = [self._ids(raw[a:b]) for a, b in zip(first[~plain].tolist(), last[~plain].tolist())]
        begin, length = np.empty(len(known), np.int64), np.empty(len(known), np.int64)
        begin[plain], length[plain] = starts, np.diff(np.append(starts, len(ids)))
        sizes = np.array([len(x) for x in others], np.int64)
        begin[~plain], length[~plain] = len(ids) + np.cumsum(sizes) - sizes, sizes
        pool = np.concatenate([ids, *others, np.array([end_id], np.uint32)])
        # The end of each text is one more part.
        parts = np.searchsorted(np.flatnonzero(marks), offsets)[1:]
        codes = np.insert(codes, parts, len(known))
        begin, length = np.append(begin, len(pool) - 1), np.append(length, 1)
        counts = length[codes]
        ends = np.cumsum(counts)
        take = np.repeat(begin[codes] - ends + counts, counts)
        take += np.arange(len(take))
        closing = ends[parts + np.arange(len(parts))]
        return pool[take], np.diff(closing, prepend=0)
