"""Format conversations as token ids with a mask over the texts that a model is to learn.

A conversation is rendered as one string and encoded once, with the place of
every token in it. The places of the turns and those of the tokens both
ascend, so a binary search finds the tokens of each text to learn. Markers are
tokens of their own, so no token ever reaches across the edge of a text.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from tokenizers import AddedToken, Tokenizer

#: Turns of a conversation that are formatted together, and characters in one row of the result.
TURNS = 4096
ROW_CHARS = 1 << 22
OUT_CHARS = 1 << 22


class Template:
    """Renders a turn as ``turn`` role ``text`` text ``end``.

    Inside roles and texts, every marker gets a backslash after its first
    character, also one that has some already, so reading takes off one.
    """

    def __init__(self, turn: str = "<|im_start|>", text: str = "<|im_sep|>", end: str = "<|im_end|>"):
        self.markers = (turn, text, end)
        opening = {marker[:1] for marker in self.markers}
        if any(len(m) < 2 or m[1] == "\\" or opening & set(m[1:]) for m in self.markers):
            raise ValueError("a marker has two characters at least, and those that markers begin with occur nowhere else in them")
        if any(a.startswith(b) for i, a in enumerate(self.markers) for j, b in enumerate(self.markers) if i != j):
            raise ValueError("no marker begins with another")
        self.plain = re.compile("|".join(rf"{re.escape(m[0])}\\*{re.escape(m[1:])}" for m in self.markers))
        self.escaped = re.compile("|".join(rf"{re.escape(m[0])}\\+{re.escape(m[1:])}" for m in self.markers))
        self.turn = re.compile("(.*?)".join(map(re.escape, self.markers)), re.DOTALL)

    def escape(self, text: str) -> str:
        return self.plain.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text)

    def unescape(self, text: str) -> str:
        return self.escaped.sub(lambda m: m[0][0] + m[0][2:], text)

    def render(self, turns: Sequence[tuple[str, str]]) -> tuple[str, np.ndarray]:
        """The rendered turns, and where in them each text begins and ends."""
        first, second, last = self.markers
        parts = [part for role, text in turns for part in (f"{first}{self.escape(role)}{second}", self.escape(text), last)]
        edges = np.cumsum([len(part) for part in parts]).reshape(-1, 3)
        return "".join(parts), edges[:, :2]

    def read(self, formatted: str) -> list[tuple[str, str]]:
        """Role and text of every rendered turn."""
        return [(self.unescape(role), self.unescape(text)) for role, text in self.turn.findall(formatted)]


def load_tokenizer(path: str, template: Template) -> Tokenizer:
    """The vocabulary with the template's markers as tokens; its own control strings are ordinary text."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    tokenizer.add_tokens([AddedToken(marker, normalized=False) for marker in template.markers])
    return tokenizer


def default_vocabulary() -> str:
    """File of the default vocabulary, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def mask(offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Which tokens overlap a span; both ascend."""
    first = np.searchsorted(offsets[:, 1], spans[:, 0], "right")
    last = np.searchsorted(offsets[:, 0], spans[:, 1], "left")
    size = len(offsets) + 1
    return np.cumsum(np.bincount(first, minlength=size) - np.bincount(last, minlength=size))[:-1] > 0


def format_conversations(
    turns: DataFrame, template: Template = Template(), learn: Sequence[str] = ("assistant",), vocabulary: str | None = None
) -> DataFrame:
    """One row per conversation: ``conv_id``, ``first_turn``, ``part``, ``n_turns``, ``formatted``, ``ids`` and ``loss``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. ``loss`` tells for each token id whether it belongs to a text
    of a role in ``learn``. Rows stand in order of ``turn``, those without one
    last; equal ones in order of role and text, and repeated rows all stay. A
    null role or text is empty. A row without ``conv_id`` is a conversation of
    its own.

    Whatever the size of a conversation, memory stays bounded: turns whose
    numbers lie in different ranges of 4,096, and those past 4 million
    characters, go to further rows, in order of ``first_turn`` (null last) and
    ``part``.
    """
    path = vocabulary or default_vocabulary()
    wanted = frozenset(learn)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(path, template)
        done: list[tuple] = []

        def finish(key: tuple, first: int | None, part: int, held: list[tuple[str, str]]) -> int:
            formatted, spans = template.render(held)
            encoded = tokenizer.encode(formatted, add_special_tokens=False)
            chosen = np.array([role in wanted for role, _ in held])
            loss = mask(np.array(encoded.offsets, np.int64), spans[chosen])
            done.append((key[0], first, part, len(held), formatted, np.array(encoded.ids, np.int32), loss))
            return len(formatted)

        def packed() -> pa.RecordBatch:
            conv, first, part, count, formatted, ids, loss = zip(*done)
            done.clear()
            bounds = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
            lists = [pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(x))) for x in (ids, loss)]
            columns = [pa.array(x, pa.int64()) for x in (conv, first, part, count)]
            names = ["conv_id", "first_turn", "part", "n_turns", "formatted", "ids", "loss"]
            return pa.RecordBatch.from_arrays([*columns, pa.array(formatted, pa.string()), *lists], names)

        key, first, part, size, ready = None, None, 0, 0, 0
        held: list[tuple[str, str]] = []
        for batch in batches:
            for conv, block, turn, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                same = conv is not None and key == (conv, block)
                if held and (not same or size + len(text) > ROW_CHARS):
                    ready += finish(key, first, part, held)
                    part, size, held = part + 1, 0, []
                    if ready > OUT_CHARS:
                        yield packed()
                        ready = 0
                if not same:
                    key, part = (conv, block), 0
                if not held:
                    first = turn
                held.append((role, text))
                size += len(text)
        if held:
            finish(key, first, part, held)
        if done:
            yield packed()

    texts = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    block = F.floor(F.col("turn") / TURNS).alias("block")
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), block, F.col("turn").cast("long").alias("turn"), *texts)
    spread = rows.repartition(F.coalesce("conv_id", F.xxhash64("turn", "role", "text")), "block")
    order = ["conv_id", F.col("block").asc_nulls_last(), F.col("turn").asc_nulls_last(), "role", "text"]
    schema = "conv_id long, first_turn long, part long, n_turns long, formatted string, ids array<int>, loss array<boolean>"
    return spread.sortWithinPartitions(*order).mapInArrow(run, schema)


def learnt_texts(ids: np.ndarray, loss: np.ndarray, tokenizer: Tokenizer, template: Template) -> list[str]:
    """The texts under the mask, decoded from their token ids."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], loss, [False]])))
    return [template.unescape(tokenizer.decode(ids[a:b], skip_special_tokens=False)) for a, b in edges.reshape(-1, 2)]


def content_digests(formatted: DataFrame, template: Template = Template(), vocabulary: str | None = None) -> DataFrame:
    """What formatted conversations hold, read back from them, to compare with their source.

    Per conversation: ``n_turns`` and ``turns_sha256`` (of role, line feed,
    text, line feed of every turn) from the rendered string, ``loss_chars`` and
    ``loss_sha256`` of the texts under the mask from the token ids, and
    ``formatted_chars``.
    """
    path = vocabulary or default_vocabulary()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(path, template)
        current: list | None = None
        for batch in batches:
            rows = []
            for conv, text, ids, loss in zip(*(batch.column(c) for c in ("conv_id", "formatted", "ids", "loss"))):
                conv, text = conv.as_py(), text.as_py()
                if current is None or conv is None or conv != current[0]:
                    rows += [current] if current else []
                    current = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                turns = template.read(text)
                current[1] += len(turns)
                for role, said in turns:
                    current[2].update(f"{role}\n{said}\n".encode())
                for said in learnt_texts(ids.values.to_numpy(), loss.values.to_numpy(zero_copy_only=False), tokenizer, template):
                    current[3] += len(said)
                    current[4].update(said.encode())
                current[5] += len(text)
            yield made(rows)
        yield made([current] if current else [])

    def made(rows: list[list]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(names)
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays(
            [pa.array([x.hexdigest() for x in c] if k == pa.string() else c, k) for c, k in zip(columns, kinds)], names
        )

    order = ["conv_id", F.col("first_turn").asc_nulls_last(), "part"]
    rows = formatted.select("conv_id", "first_turn", "part", "formatted", "ids", "loss").repartition("conv_id")
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return rows.sortWithinPartitions(*order).mapInArrow(run, schema)
