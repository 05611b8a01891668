"""A keyed upsert sink for ``foreachBatch``.

The target is a Parquet table bucketed by a hash of the key. Each micro-batch
merges the buckets it touches with its rows, writes them to a new folder and
then switches these buckets over in one release. Nothing that is stored is
overwritten, so a stop at any point loses no row, and readers see a batch whole
or not at all. Replaying a batch after a failure gives the same table, so with
the stream's checkpoint every record takes effect exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.sources.releases import Releases

BUCKET = "bucket"


def read_upserted(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of an upsert target; an empty table before its first batch."""
    _, buckets = Releases(spark, path).latest()
    if not buckets:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[entry.folder for entry in buckets.values()])


class KeyedUpsertSink:
    """Upsert micro-batches into ``path`` by ``keys``.

    ``order_col`` decides between an existing row and an incoming one (the
    larger wins, an equal one keeps the stored row); without it the incoming
    row always wins, which suits streams whose rows are already the
    authoritative state of their key.
    """

    def __init__(self, path: str, keys: Sequence[str], order_col: str | None = None, buckets: int = 64):
        self.path = path
        self.keys = list(keys)
        self.order_col = order_col
        self.buckets = buckets

    def bucket_of(self) -> F.Column:
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.buckets)).cast("int")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        release = Releases(spark, self.path)
        _, stored = release.latest()
        # Rows bucketed by another count would leave a key in two buckets.
        if any(not name.endswith(f" of {self.buckets}") for name in stored):
            raise ValueError(f"{self.path} was not written with {self.buckets} buckets")
        rows = batch.withColumn("_incoming", F.lit(1))
        touched = [r[0] for r in batch.select(self.bucket_of()).distinct().collect()]
        if not touched:
            return
        names = {bucket: f"{bucket} of {self.buckets}" for bucket in touched}
        folders = [stored[name].folder for name in names.values() if name in stored]
        if folders:
            rows = spark.read.schema(batch.schema).parquet(*folders).withColumn("_incoming", F.lit(0)).unionByName(rows)
        order = [F.col(self.order_col).desc_nulls_last(), F.col("_incoming").asc()] if self.order_col else [F.col("_incoming").desc()]
        w = Window.partitionBy(*self.keys).orderBy(*order)
        merged = rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "_incoming")
        folder = f"{self.path}/{uuid4().hex}"
        # Rebalancing gives a large bucket to several tasks and small ones to one.
        merged.withColumn(BUCKET, self.bucket_of()).hint("rebalance", F.col(BUCKET)).write.partitionBy(BUCKET).parquet(folder)
        release.switch({name: (f"{folder}/{BUCKET}={bucket}", "") for bucket, name in names.items()})
