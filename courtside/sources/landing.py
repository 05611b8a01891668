"""Landing and staging on files: raw JSON documents and staged JSON lines.

Raw documents are stored under ``key=value`` folders, replacing the documents
of the keys being written. Each is one JSON string on a line of its own, so it
comes back whole, whatever line breaks it holds. Staged rows are
JSON lines under the same kind of folders. Key folders are always read back
with an explicit string schema, so a game id such as ``0029600001`` keeps its
leading zeros instead of being inferred as a number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.functions.seasons import SEASON_TYPES
from courtside.sources.payloads import json_value


def _key_schema(keys: Sequence[str]) -> list[T.StructField]:
    return [T.StructField(k, T.StringType(), True) for k in keys]


def land_payloads(docs: DataFrame, path: str, keys: Sequence[str], body_col: str = "body") -> None:
    """Store each document's JSON text under its key folders, replacing those keys' documents."""
    (
        docs.select(*[F.col(k).cast("string") for k in keys], F.col(body_col).alias("body"))
        .repartition(*keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .json(path)
    )


def read_payloads(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Landed documents with their key columns (as strings) and the JSON text as ``body``."""
    schema = T.StructType([T.StructField("body", T.StringType(), True), *_key_schema(keys)])
    return spark.read.schema(schema).json(path)


def scan_payloads(
    spark: SparkSession, path: str, keys: Sequence[str], result_set: str, record_schema: T.StructType
) -> DataFrame:
    """One typed row per record of ``result_set`` in every landed document (empty arrays give none)."""
    docs = read_payloads(spark, path, keys).where(F.size(json_value()) > 0)
    body = T.StructType([T.StructField(result_set, T.ArrayType(record_schema))])
    recs = docs.select(*keys, F.explode(F.from_json("body", body)[result_set]).alias("_r"))
    return recs.select(*keys, *[F.col("_r")[f.name].alias(f.name) for f in record_schema.fields])


def write_staged(rows: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Write staged rows as JSON lines under their key folders, replacing those keys' rows."""
    (
        rows.repartition(*keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .json(path)
    )


def scan_staged(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """Read staged JSON lines with a fixed schema; key folders come back as strings."""
    full = T.StructType([*[f for f in schema.fields if f.name not in keys], *_key_schema(keys)])
    return spark.read.schema(full).option("basePath", path).json(path)


def staged_counts(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Staged lines per key folder -> keys, rows."""
    schema = T.StructType([T.StructField("value", T.StringType(), True), *_key_schema(keys)])
    lines = spark.read.schema(schema).text(path)
    return lines.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def union_season_types(regular: DataFrame, playoffs: DataFrame, column: str = "_SEASON_TYPE") -> DataFrame:
    """Tag regular-season and playoff records with their season type and concatenate them."""
    tagged = [df.withColumn(column, F.lit(label)) for df, label in zip((regular, playoffs), SEASON_TYPES)]
    return tagged[0].unionByName(tagged[1], allowMissingColumns=True)
