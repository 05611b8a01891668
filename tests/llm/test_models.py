"""Trained models on held-out documents, and sampling to target shares."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from courtside.llm.mixing import mixed_documents, raked, with_keep
from courtside.llm.quality_classifier import document_quality, fit_quality, with_quality
from courtside.llm.samples import labelled_sample
from courtside.llm.topics import _usage, fit_topics, topic_and_words
from courtside.llm.toxicity import document_severity, fit_severity, with_severity
from courtside.sources.tables import read_table
from tests.conftest import data_root
from tests.llm.samples import documents, prose, texts

LABELS = "doc_id long, toxic int, quality int"


def test_quality_of_held_out_documents(spark):
    labels = read_table(spark, data_root("sf0.1"), "labels")
    scored = document_quality(spark, data_root("sf0.1")).join(labels, "doc_id").where("held_out")
    right = scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.min("score"), F.max("score")).first()
    assert right[0] > 0.95 and 0 <= right[1] < right[2] <= 1


def test_severity_of_unseen_documents(spark):
    """The marked words stand in for abuse; they are made up for the test."""
    draw = random.Random(9)
    rows, labels = [], []
    for i in range(600):
        words = prose(100 + i, 60)
        for _ in range((0, 0, 1, 4)[i % 4] * 2):
            words.insert(draw.randrange(len(words)), draw.choice(["Grobble", "snarfish", "snarfed", "vexlout"]))
        rows.append(" ".join(words))
        labels.append((3 * i + 1, int(i % 4 > 1), 1))
    docs = documents(spark, rows)
    model = fit_severity(docs.where("doc_id % 5 <> 0"), spark.createDataFrame(labels, LABELS))
    found = {r.doc_id: r for r in with_severity(docs, model).where("doc_id % 5 = 0").collect()}
    assert all(r.toxic == (i // 3 % 4 > 1) for i, r in found.items())
    mean = [sum(r.expected_severity for i, r in found.items() if i // 3 % 4 == kind) for kind in (1, 2, 3)]
    assert mean[0] < mean[1] < mean[2]
    assert not any(r.toxic for r in with_severity(documents(spark), model).collect())


def test_severity_of_the_landed_documents(spark):
    scored = document_severity(spark, data_root("sf0.1")).join(read_table(spark, data_root("sf0.1"), "labels").withColumnRenamed("toxic", "known"), "doc_id")
    rates = {r.known: r.rate for r in scored.groupBy("known").agg(F.avg(F.col("toxic").cast("int")).alias("rate")).collect()}
    assert rates[1] > 0.85 and rates[0] < 0.01


@pytest.mark.parametrize(("fit", "apply"), [(fit_quality, with_quality), (fit_severity, with_severity)])
def test_models_without_labels(spark, fit, apply):
    model = fit(documents(spark), spark.createDataFrame([], LABELS))
    assert apply(documents(spark), model).count() == len(texts())
    assert apply(documents(spark).limit(0), model).count() == 0


def test_samples_meet_target_shares(spark):
    docs = documents(spark, [" ".join(prose(i, 20 + i % 30)) for i in range(900)])
    wanted = {"s0": 0.5, "s1": 0.3, "s2": 0.2}
    target = spark.createDataFrame(list(wanted.items()), "value string, target double")
    mixed = mixed_documents(docs, {"source": target}, share=0.4)
    assert mixed.columns[:4] == docs.columns[:4] and mixed.count() == 900
    tokens = {r.source: r.t for r in mixed.groupBy("source").agg(F.sum(F.col("mix.keep") * F.col("mix.n_words")).alias("t")).collect()}
    for source, share in wanted.items():
        assert tokens[source] / sum(tokens.values()) == pytest.approx(share, rel=0.05)
    drawn = mixed.where("mix.sampled").count()
    assert 250 < drawn < 470


def test_raking_meets_three_margins_like_plain_scaling(spark):
    draw = random.Random(4)
    names = ("source", "lang", "topic")
    keys = [(s, g, t) for s in ("a", "b", None) for g in ("x", "y") for t in (0, 1, 2)]
    tokens = {key: draw.randrange(500, 2000) for key in keys}
    wanted = {"source": {"a": 0.4, "b": 0.35, None: 0.25}, "lang": {"x": 0.55, "y": 0.45}, "topic": {0: 0.3, 1: 0.3, 2: 0.4}}
    keep = dict.fromkeys(keys, 0.3)
    for _ in range(200):
        for place, name in enumerate(names):
            held = {v: sum(tokens[k] * keep[k] for k in keys if k[place] == v) for v in wanted[name]}
            keep = {k: min(1.0, keep[k] * wanted[name][k[place]] * 0.3 * sum(tokens.values()) / held[k[place]]) for k in keys}
    cells = spark.createDataFrame([(*key, n) for key, n in tokens.items()], "source string, lang string, topic int, tokens long")
    kinds = {"source": "string", "lang": "string", "topic": "int"}
    targets = {name: spark.createDataFrame(list(wanted[name].items()), f"value {kinds[name]}, target double") for name in names}
    found = {(r.source, r.lang, r.topic): r.keep for r in raked(cells, targets, share=0.3, drift=1e-7).collect()}
    assert found == pytest.approx(keep, rel=1e-4)


@pytest.mark.parametrize("sent", [0, 10])
def test_every_row_gets_the_weight_of_its_cell(spark, sent):
    """Few cells are sent to the rows, many are joined in parts; null is a value like any other."""
    rows = spark.createDataFrame([("a", 1, i) for i in range(300)] + [(None, 1, 1), ("b", None, 1), (None, None, 1)], "source string, topic int, id int")
    weights = spark.createDataFrame([("a", 1, 0.1), (None, 1, 0.2), ("b", None, 0.3), (None, None, 0.4)], "of_source string, of_topic int, keep double")
    found = with_keep(rows, weights, {"source": F.col("source"), "topic": F.col("topic")}, F.xxhash64("id"), sent)
    counts = {(r.source, r.topic, r.keep): r["count"] for r in found.groupBy("source", "topic", "keep").count().collect()}
    assert counts == {("a", 1, 0.1): 300, (None, 1, 0.2): 1, ("b", None, 0.3): 1, (None, None, 0.4): 1}


def test_a_repeated_id_gives_one_text_to_a_sample(spark):
    docs = spark.createDataFrame([(1, f"text {i}") for i in range(50)] + [(2, "other"), (3, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1, 0), (2, 0, 0), (3, 0, 0)], LABELS)
    found = labelled_sample(docs, labels, "toxic", 10, 1000)
    assert sorted(zip(found.text, found.label)) == [("other", 0), ("text 0", 1)]


def test_mixing_odd_documents(spark):
    assert mixed_documents(documents(spark)).count() == len(texts())
    assert mixed_documents(documents(spark).limit(0)).count() == 0


def test_topics_are_fitted_on_all_whole_texts(spark):
    """Each text has one word, so a topic's centre tells how many of its texts have which word."""
    words = [f"w{i % 12}" for i in range(2400)]
    long = [" ".join([f"long{i % 3}"] * 5000) for i in range(6)]
    docs = documents(spark, words + long)
    centres = fit_topics(docs, topics=4)
    assert len(centres) == 4
    topics = {r.text: r.topic for r in docs.select("text", topic_and_words(centres)["topic"].alias("topic")).distinct().collect()}
    for topic, centre in enumerate(centres):
        texts_of = [text for text in words + long if topics[text] == topic]
        slots = _usage(pa.array(texts_of, pa.string()))[0].sum(axis=0)
        assert np.allclose(centre, slots / np.linalg.norm(slots), atol=1e-6)


def test_topics_of_long_texts_only(spark):
    docs = documents(spark, [" ".join(prose(i % 2, 9000, 300 + 300 * (i % 2))) for i in range(6)])
    assert len(fit_topics(docs, topics=2)) == 2
