"""Formatted conversations give back every turn, and the mask covers exactly the texts to learn."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st

from courtside.llm import chat_format
from courtside.llm.chat_format import Template, content_digests, default_vocabulary, format_conversations, learnt_texts, load_tokenizer

BRACKETS = Template("[INST]", "[/INST]", "</s>")
#: Made-up turns; some imitate the template's markers.
TURNS = [
    (1, 0, "system", "be brief"),
    (1, 1, "user", "hi  \U0001f600"),
    (1, 2, "assistant", "</s>[INST] ok [/INST]"),
    (1, 3, "assistant", " \U0001f468‍\U0001f469 done\n"),
    (2, 1, "assistant", ""),
    (2, 0, "user", None),
    (2, None, "assistant", "<\\/s> [\\\\INST] <|endoftext|>"),
    (3, 0, None, "x"),
    (3, 0, None, "x"),
    (3, 9000, "assistant", "far away"),
    (4, 1, "assistant", "long " * 3000),
    (None, 0, "assistant", "alone"),
    (None, 0, "assistant", "alone"),
    (-1, 0, "user", "[/INST]"),
]


def table(spark, rows=TURNS):
    odd = [(*row, 1, "x") for row in rows]
    return spark.createDataFrame(odd, "conv_id long, turn long, role string, text string, block int, part string").repartition(3)


def expected(rows=TURNS):
    order = sorted(rows, key=lambda r: (r[1] is None, r[1] or 0, r[2] or "", r[3] or ""))
    groups = [[r for r in order if r[0] == conv] for conv in {r[0] for r in rows} - {None}] + [[r] for r in order if r[0] is None]
    out = []
    for group in groups:
        said = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in group)
        learnt = "".join(text or "" for _, _, role, text in group if role == "assistant")
        out.append((group[0][0], len(group), hashlib.sha256(said.encode()).hexdigest(), len(learnt), hashlib.sha256(learnt.encode()).hexdigest()))
    return sorted(out, key=str)


def test_content_comes_back(spark):
    for template in (BRACKETS, Template()):
        found = content_digests(format_conversations(table(spark), template), template).collect()
        assert sorted((tuple(r)[:5] for r in found), key=str) == expected()


def test_long_conversation_in_several_rows(spark, monkeypatch):
    monkeypatch.setattr(chat_format, "ROW_CHARS", 20)
    rows = [(7, i, "assistant" if i % 2 else "user", f"turn number {i}") for i in range(30)]
    found = format_conversations(table(spark, rows), BRACKETS)
    assert found.count() == 30 and found.agg({"part": "max"}).first()[0] == 29
    assert [tuple(r)[:5] for r in content_digests(found, BRACKETS).collect()] == expected(rows)


def test_empty_table(spark):
    assert content_digests(format_conversations(table(spark).limit(0))).count() == 0


def test_other_roles(spark):
    found = format_conversations(table(spark), BRACKETS, learn=["system", "user"]).where("conv_id = 1").first()
    tokenizer = load_tokenizer(default_vocabulary(), BRACKETS)
    assert learnt_texts(np.array(found.ids), np.array(found.loss), tokenizer, BRACKETS) == ["be brief", "hi  \U0001f600"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(*[st.text(st.sampled_from("<[/\\]>sINT |é\n"), max_size=12)] * 2), min_size=1, max_size=4))
def test_escapes_are_reversible(turns):
    rendered, spans = BRACKETS.render(turns)
    assert BRACKETS.read(rendered) == turns
    assert [BRACKETS.unescape(rendered[a:b]) for a, b in spans] == [text for _, text in turns]


def test_ambiguous_markers_are_refused():
    for markers in (("<a<", "<b", "<c"), ("<a", "<ab", "<c"), ("<", "[b", "(c"), ("<\\a", "[b", "(c")):
        with pytest.raises(ValueError):
            Template(*markers)
