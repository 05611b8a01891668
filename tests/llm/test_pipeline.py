"""The corpus pipeline from documents to packed sequences."""

from __future__ import annotations

import corpus_pipeline
from tests.conftest import data_root


def test_every_stage_hands_on_documents(spark, scratch_dir):
    root = data_root("sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet").selectExpr("'a' AS n_words", "'b' AS mix", "*", "'c' AS quality_score")
    columns, count = docs.columns, docs.count()
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        path = f"{scratch_dir}/stage{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == columns and docs.where("n_words <> 'a' OR mix <> 'b' OR quality_score <> 'c'").isEmpty() and 0 < docs.count() <= count
        count = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert packed.select("doc_id").distinct().count() == count
