"""Writers for the loaded tables: whole-table replace, date replace and validation gates.

Day-partitioned tables are written as Parquet folders ``<date_col>=YYYY-MM-DD``.
A date is replaced with a static ``INSERT OVERWRITE ... PARTITION`` through a
catalog table over the folder, which clears the date even when it has no rows
and leaves every other date untouched. Several dates at once use dynamic
partition overwrite, which rewrites only the dates present in the data.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException


class LoadRejected(Exception):
    """Raised when validation finds rows a load may not write; nothing was written."""

    def __init__(self, message: str, violations: list):
        super().__init__(message)
        self.violations = violations


def conform(df: DataFrame, schema: T.StructType, required: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Coerce ``df`` to ``schema`` and list rows that do not fit.

    Returns (typed rows, violations). A violation is a missing or an unknown
    column, a value that its column's type cannot hold unchanged, or a NULL in
    a required column.
    """
    present = set(df.columns)
    checks = [F.lit(f"{c}: unknown column") for c in df.columns if c not in schema.names]
    typed_cols = []
    for f in schema.fields:
        if f.name not in present:
            typed_cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            checks.append(F.when(F.lit(True), F.lit(f"{f.name}: missing column")))
            continue
        src = F.col(f.name)
        typed = src if df.schema[f.name].dataType == f.dataType else src.try_cast(f.dataType)
        typed_cols.append(typed.alias(f.name))
        lossy = typed.isNull()
        if isinstance(df.schema[f.name].dataType, T.NumericType) and isinstance(f.dataType, T.NumericType):
            lossy = lossy | (typed != src)
        checks.append(F.when(src.isNotNull() & lossy, F.lit(f"{f.name}: bad value")))
        if f.name in required:
            checks.append(F.when(src.isNull(), F.lit(f"{f.name}: required")))
    problems = F.array_compact(F.array(*checks))
    violations = df.select(F.explode(problems).alias("problem")).groupBy("problem").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return df.select(*typed_cols), violations


def require_valid(violations: DataFrame, what: str) -> None:
    """Raise ``LoadRejected`` if the violation report has any row (one small action)."""
    found = violations.collect()  # at most three kinds per column
    if found:
        raise LoadRejected(f"{what}: {len(found)} kinds of invalid rows, nothing written", found)


def _write_dates(df: DataFrame, path: str, partition_col: str, spread_cols: Sequence[str], mode: str) -> None:
    """Write a folder per date, dealing rows to tasks in ranges of date and ``spread_cols``.

    A task holds whole small dates or a slice of a large one. The number of
    tasks is given, so that adaptive execution doesn't fold a write of many
    dates into one task.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [c for c in spread_cols or df.columns if c != partition_col]
    (
        df.repartitionByRange(tasks, partition_col, *keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy(partition_col)
        .parquet(path)
    )


def replace_table(df: DataFrame, path: str, partition_col: str | None = None, spread_cols: Sequence[str] = ()) -> None:
    """Replace a whole table with ``df`` (a rerun over the same input writes the same table)."""
    if partition_col is None:
        df.write.mode("overwrite").parquet(path)
    else:
        _write_dates(df, path, partition_col, spread_cols, "static")


def replace_dates(df: DataFrame, path: str, partition_col: str, spread_cols: Sequence[str] = ()) -> None:
    """Rewrite only the dates present in ``df``; other dates stay as they are."""
    _write_dates(df, path, partition_col, spread_cols, "dynamic")


def _catalog_table(spark: SparkSession, path: str, schema: T.StructType, partition_col: str) -> str:
    name = "courtside_" + hashlib.sha1(path.encode()).hexdigest()[:16]
    if not spark.catalog.tableExists(name):
        data_cols = ", ".join(
            f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name != partition_col
        )
        part_type = schema[partition_col].dataType.simpleString()
        spark.sql(
            f"CREATE TABLE {name} ({data_cols}, `{partition_col}` {part_type}) USING parquet "
            f"PARTITIONED BY (`{partition_col}`) LOCATION '{path}'"
        )
    if _exists(spark, path):
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return name


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def replace_date(spark: SparkSession, df: DataFrame, path: str, partition_col: str, day: dt.date) -> None:
    """Replace one date of a day-partitioned table with the rows of ``df`` (possibly none)."""
    name = _catalog_table(spark, path, df.schema, partition_col)
    view = f"{name}_incoming"
    df.where(F.col(partition_col) == F.lit(day)).drop(partition_col).createOrReplaceTempView(view)
    data_cols = ", ".join(f"`{c}`" for c in df.columns if c != partition_col)
    spark.sql(
        f"INSERT OVERWRITE TABLE {name} PARTITION (`{partition_col}` = DATE'{day.isoformat()}') "
        f"SELECT {data_cols} FROM {view}"
    )
    spark.catalog.dropTempView(view)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a day-partitioned table back with its declared schema (partition column typed)."""
    # Drop cached file listings of the path: a load may just have rewritten it.
    spark.catalog.refreshByPath(path)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_partitioned_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Like ``read_partitioned``, but an empty table when nothing was written at ``path`` yet."""
    try:
        return read_partitioned(spark, path, schema)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def delete_dates(spark: SparkSession, path: str, schema: T.StructType, partition_col: str, dates: Sequence[dt.date]) -> None:
    """Remove every row of the named dates from a day-partitioned table; other dates stay as they are."""
    empty = spark.createDataFrame([], schema)
    for day in dates:
        replace_date(spark, empty, path, partition_col, day)


def read_shards(spark: SparkSession, paths: Sequence[str], schema: T.StructType) -> DataFrame:
    """Read tables split into shards (for example by era) as one table with a fixed schema."""
    parts = [read_partitioned(spark, p, schema) for p in paths]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
