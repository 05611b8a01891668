"""Main text of web pages, with a suffix array per host to find what its pages have in common.

All text of a host's pages is compared by its suffixes. Outside the text that
a page marks as its article (or else as its main part), there is one for every
word: long runs that other pages of the host have as well are removed, and what
is left is the page's own; a block of text goes or stays as a whole. Marked text
has one suffix for every block, compared to the block's end. A marked element
of which other pages have every block, such as a card that leads to another
article, goes if the page has an article of its own that is as long. Otherwise
it is a copy of an article, which is text too, and stays whole. Marked text
stands alone if it holds at least half of the page's own words; beside a mere
teaser, the page's other own text stays too.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from courtside.llm.page_blocks import ARTICLE, LOOSE, MAIN, blocks
from courtside.llm.suffixes import heads, shared_suffixes
from courtside.llm.words import span_hashes, split, within, word_hashes
from courtside.sources.tables import read_table

#: Words that a repeated run has at least.
RUN = 8
#: Pages held as Python objects at once.
PAGES = 256


def in_blocks(pages: DataFrame, packed: bool) -> DataFrame:
    """``row``, ``page_id`` and ``url`` with the ``kinds``, ``parts`` and ``sizes`` (in words) of all blocks, and their ``text`` in lines.

    Blocks of marked text are of kind ``ARTICLE``, also if a page without
    articles marks its main part only; ``parts`` numbers the marked elements.
    ``row`` is a hash that tells pages apart, also those with the same
    ``page_id``; rows that are equal in all columns are one page. ``packed``
    text is compressed, and the lines of furniture are empty.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, PAGES):
                part = batch.slice(at, PAGES)
                kinds, parts, sizes, texts = [], [], [], []
                for page in part.column("html"):
                    found = blocks(page.as_py() or "")
                    best = max((kind for kind, _, _ in found if kind >= MAIN), default=ARTICLE)
                    kinds.append([ARTICLE if kind == best else kind for kind, _, _ in found])
                    parts.append([number for _, number, _ in found])
                    sizes.append([text.count(" ") + 1 for _, _, text in found])
                    lines = "\n".join("" if packed and kind < LOOSE else text for kind, _, text in found).encode()
                    texts.append(zlib.compress(lines) if packed else lines)
                columns = [part.column(c) for c in ("row", "page_id", "url")]
                columns += [pa.array(x, pa.list_(pa.int32())) for x in (kinds, parts, sizes)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.binary())], ["row", "page_id", "url", "kinds", "parts", "sizes", "text"])

    known = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    row = F.xxhash64("page_id", F.coalesce("url", F.lit("")), F.coalesce("html", F.lit("")))
    schema = "row long, page_id long, url string, kinds array<int>, parts array<int>, sizes array<int>, text binary"
    return known.withColumn("row", row).mapInArrow(parse, schema)


def common_runs(pages: DataFrame) -> DataFrame:
    """``doc_id`` (the page's ``row``) and ``places`` of text that another page of the host has.

    A place from 0 on is one in the page's words outside marked text, where
    ``RUN`` such words begin. Place -1 is the page's first marked block, -2 the
    second; the whole block is in marked text of another page.
    """

    def rows(piece: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = split(piece.column("text"))
        codes = (word_hashes(words) >> np.uint64(32)).astype(np.uint32)
        docs = piece.column("doc_id").to_numpy()
        hosts = np.array([xxhash.xxh32_intdigest(host.as_py()) for host in piece.column("host")], np.uint32)
        sizes = piece.column("sizes").flatten().to_numpy()
        marked = piece.column("kinds").flatten().to_numpy() == ARTICLE

        beside = ~np.repeat(marked, sizes)
        bounds = np.append(0, np.cumsum(beside))[words.bounds]
        places, text = within(bounds, RUN)
        keys = np.column_stack([hosts[text], heads(codes[beside], places, RUN)])

        # The last two codes of a marked block's suffix stand for all of the block.
        ends = np.cumsum(sizes)[marked]
        starts = ends - sizes[marked]
        page = np.searchsorted(words.bounds, starts, "right") - 1
        first = codes[np.minimum(starts[:, None] + np.arange(RUN - 2), ends[:, None] - 1)]
        whole = span_hashes(words.data, words.first[starts], words.last[ends - 1])
        blocks_keys = np.column_stack([~hosts[page], first, whole >> np.uint64(32), whole & np.uint64(0xFFFFFFFF)])
        number = np.arange(len(page)) - np.searchsorted(page, page)
        keys = np.concatenate([keys, blocks_keys]).astype(">u4")
        return keys, docs[np.append(text, page)], np.append(places - bounds[text], -1 - number)

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1))
    parsed = in_blocks(pages.where("page_id is not null"), packed=False)
    streams = parsed.select(F.col("row").alias("doc_id"), host.alias("host"), "kinds", "sizes", "text")
    return shared_suffixes(streams, rows)


def own_blocks(kinds: np.ndarray, parts: np.ndarray, sizes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which blocks of a page are its main text, given the ``places`` that other pages of its host have."""
    marked = kinds == ARTICLE
    own = kinds >= LOOSE

    beside = sizes[~marked]
    runs = places[places >= 0]
    size = int(beside.sum()) + 1
    shared = np.cumsum(np.bincount(runs, minlength=size) - np.bincount(runs + RUN, minlength=size)) > 0
    unshared = np.append(0, np.cumsum(~shared))
    ends = np.cumsum(beside)
    own[~marked] &= unshared[ends] > unshared[ends - beside]

    count = int(marked.sum())
    known = np.bincount(-1 - places[places < 0], minlength=count)[:count] > 0
    words = np.bincount(parts[marked], sizes[marked])
    news = np.bincount(parts[marked], ~known, minlength=len(words)) > 0
    copies = ~news & (words >= RUN)
    if words[copies].sum() <= words[~copies].sum():
        own[marked] = ~copies[parts[marked]]

    if not own.any():
        own = kinds >= LOOSE  # a page without own words is a copy of another, and is kept
    level = next(k for k in (ARTICLE, MAIN, LOOSE) if 2 * sizes[own & (kinds >= k)].sum() >= sizes[own].sum())
    return own & (kinds >= level)


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page, from ``html``.

    Blocks are joined by a space in page order. A page without any text, or
    without html, has an empty one. Pages with a null ``page_id`` are not
    compared with others.
    """

    def keep_own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, PAGES):
                part = batch.slice(at, PAGES)
                out = []
                for text, *numbers in zip(*(part.column(c).to_pylist() for c in ("text", "kinds", "parts", "sizes", "places"))):
                    own = own_blocks(*(np.array(x or (), np.int64) for x in numbers))
                    out.append(" ".join(line for line, kept in zip(zlib.decompress(text).decode().split("\n"), own) if kept))
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(out, pa.string())], ["page_id", "url", "text"])

    compared = in_blocks(pages, packed=True).join(common_runs(pages).withColumnRenamed("doc_id", "row"), "row", "left")
    return compared.select("page_id", "url", "kinds", "parts", "sizes", "text", "places").mapInArrow(keep_own, "page_id long, url string, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of all ``pages`` and its length in characters."""
    return main_text(read_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))
