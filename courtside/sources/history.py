"""Histories that keep every fetched record, with a ledger of the batches appended.

A batch is what was fetched on one day. Each load writes its records to a
folder of its own and then adds one file to the ledger, which names the folder;
rows count only once the ledger does. So a load that stops midway leaves
nothing behind that is read, the next one completes it, and a batch that is
sent again adds nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.functions.latest import FETCHED_AT

LEDGER = "load string, batch date, received long, appended long"
DAY_MICROS = 86_400_000_000


def fetch_date() -> Column:
    """UTC date of the fetch, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(FETCHED_AT)) / DAY_MICROS).cast("int"))


class History:
    """Every record of one log, by ``date_col``; ``keys`` and the fetch time tell records apart."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str], date_col: str = "GAME_DATE"):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.keys, self.date_col = list(keys), date_col

    def ledger(self) -> DataFrame:
        """One row per load and batch: rows received, and records that the load added."""
        try:
            return self.spark.read.schema(LEDGER).json(f"{self.path}/ledger")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LEDGER)

    def read(self) -> DataFrame:
        """All records of the loads in the ledger."""
        loads = [r.load for r in self.ledger().select("load").distinct().collect()]  # one per run that added something
        if not loads:
            return self.spark.createDataFrame([], self.schema)
        schema = T.StructType([*self.schema.fields, T.StructField("load", T.StringType())])
        return self.spark.read.schema(schema).parquet(f"{self.path}/records").where(F.col("load").isin(loads)).select(self.schema.names)

    def append(self, staged: DataFrame) -> None:
        """Add the records of ``staged`` that the history lacks; those it has stay untouched.

        Batches whose records are all in are told by their number alone; only
        of those that came in part are the stored records compared.
        """
        identity = [*self.keys, FETCHED_AT]
        copies = staged.groupBy(*identity).agg(F.count(F.lit(1)).alias("_copies"))
        sizes = copies.groupBy(fetch_date().alias("batch")).agg(F.sum("_copies").alias("received"), F.count(F.lit(1)).alias("records"))
        known = self.ledger().groupBy("batch").agg(F.sum("appended").alias("known"))
        todo = sizes.join(known, "batch", "left").where("known IS NULL OR known < records").collect()  # at most one per day
        if not todo:
            return
        wanted = self.spark.createDataFrame([(r.batch, r.received) for r in todo], "batch date, received long")
        rows = staged.dropDuplicates(identity).withColumn("batch", fetch_date()).join(F.broadcast(wanted), "batch", "left_semi")
        partial = [r.batch for r in todo if r.known is not None]
        if partial:
            stored = self.read().where(fetch_date().isin(partial)).select(*[F.col(c).alias(f"_{i}") for i, c in enumerate(identity)])
            rows = rows.join(stored, [rows[c].eqNullSafe(stored[f"_{i}"]) for i, c in enumerate(identity)], "left_anti")
        load = uuid4().hex
        folder = f"{self.path}/records/load={load}"
        tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        spread = rows.select(self.schema.names).repartitionByRange(tasks, self.date_col, *self.keys)
        spread.write.partitionBy(self.date_col).parquet(folder)
        added = self.spark.read.schema(self.schema).parquet(folder).groupBy(fetch_date().alias("batch")).agg(F.count(F.lit(1)).alias("appended"))
        entry = added.join(wanted, "batch").select(F.lit(load).alias("load"), "batch", "received", "appended")
        entry.coalesce(1).write.mode("append").json(f"{self.path}/ledger")

    def batches(self) -> DataFrame:
        """Per batch: rows received, records appended, and corrections among these.

        A correction differs in any column but the fetch time from the record
        of the same keys that was fetched last before it, whichever came first.
        """
        values = F.struct(*[F.col(c) for c in self.schema.names if c != FETCHED_AT])
        earlier = Window.partitionBy(*self.keys).orderBy(FETCHED_AT)
        records = self.read().select(*self.keys, FETCHED_AT, values.alias("_values"))
        before = F.lag("_values").over(earlier)
        judged = records.select(fetch_date().alias("fetch_date"), (before.isNotNull() & ~F.col("_values").eqNullSafe(before)).alias("_corrects"))
        counts = judged.groupBy("fetch_date").agg(F.count(F.lit(1)).alias("appended"), F.count_if("_corrects").alias("corrections"))
        received = self.ledger().groupBy(F.col("batch").alias("fetch_date")).agg(F.max("received").alias("received"))
        return received.join(counts, "fetch_date").select("fetch_date", "received", "appended", "corrections")
