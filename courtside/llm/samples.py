"""Bounded samples of labelled texts for fitting small models on Spark's driver."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, max_bytes: int) -> pd.DataFrame:
    """``text`` and ``label`` of up to ``per_class`` documents of each class 0 and 1.

    Documents are taken in the order of a hash of ``doc_id``, so a sample
    does not depend on how the tables are laid out. Texts over ``max_bytes``
    and null texts are not used for fitting, and of the texts of one id only
    the first in binary order. At most 2 x ``per_class`` x ``max_bytes`` bytes
    reach the driver.
    """
    ids = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id is not null")
    order = F.xxhash64("doc_id")
    chosen = ids.where("label = 1").orderBy(order, "doc_id").limit(per_class).union(
        ids.where("label = 0").orderBy(order, "doc_id").limit(per_class)
    )
    texts = docs.select("doc_id", "text").where(F.octet_length("text") <= max_bytes)
    found = texts.join(F.broadcast(chosen.distinct()), "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text"))  # at most 2 x per_class ids
    found = found.toArrow().to_pandas().sort_values(["doc_id", "label"], ignore_index=True)
    return found.sample(frac=1, random_state=7, ignore_index=True)[["text", "label"]]
