"""From raw documents to packed training sequences, in five steps that each write their result."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, functions as F

from courtside.llm.mixing import mixed_documents
from courtside.llm.packing import pack
from courtside.llm.quality_classifier import REJECT_BELOW, fit_quality, held_out, with_quality
from courtside.llm.simhash_dedup import without_near_duplicates
from courtside.llm.substring_dedup import cut_repeats
from courtside.session import checkpoint_root
from courtside.sources.tables import read_table


def unused(docs: DataFrame, name: str) -> str:
    """A column name that the documents don't have."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the compression classifier, learnt from the labelled ones, does not reject."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out())
    model = fit_quality(read_table(spark, sf_dir, "documents"), labels)
    score = unused(docs, "quality_score")
    return with_quality(docs, model, column=score).where(F.col(score) >= REJECT_BELOW).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints of 4-word shingles differ in at most 4 bits."""
    return without_near_duplicates(docs, shingle=4, distance=4)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 50 words or more that an earlier one has; those with nothing left go."""
    words, removed = unused(docs, "words_before"), unused(docs, "words_removed")
    cut = cut_repeats(docs, window=50, counts=(words, removed))
    kept = cut.where((F.col(removed) == 0) | (F.col(removed) < F.col(words)))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast("long"))
    return kept.select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample with evened-out shares of sources, languages and topics."""
    mix = unused(docs, "mix")
    return mixed_documents(docs, column=mix).where(F.col(mix)["sampled"]).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in training sequences of up to 1,024."""
    return pack(docs, length=1024, end_id=0)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("SimHash near-dedup", drop_near_duplicates),
    ("substring dedup", cut_repeated_passages),
    ("mixing sources to target weights", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written under the session's checkpoint folder and read again."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
