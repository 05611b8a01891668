"""Tables that change together: a release names the folders that hold them.

A job writes each table to a new folder and adds the release last, as one line
in one file. Readers take the latest release, so a job that stops halfway
leaves every table as it was, and no reader sees some of them new and others
old. A table whose rows are the same as before keeps its folder, so a rerun
changes nothing. Folders of earlier releases stay for those who still read
them. One job publishes to a place at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RELEASE = "release long, tables map<string,struct<folder:string,digest:string>>"
#: What stands between the keys that a line names and the line's own JSON text.
VALUE = ',"value":'


class Releases:
    """The releases under ``base``, and what was written for the next one."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")
        self.written: dict[str, tuple[str, str]] = {}

    def latest(self) -> tuple[int, dict[str, T.Row]]:
        """Number of the latest release (0 before the first), and folder and digest of each of its tables."""
        try:
            found = self.spark.read.schema(RELEASE).json(f"{self.base}/releases").orderBy(F.desc("release")).first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            found = None
        return (found.release, found.tables) if found else (0, {})

    def _write(self, table: str, rows: DataFrame, form: str, keys: Sequence[str]) -> None:
        """Write rows to a new folder for the next release, counting and hashing them on the way there."""
        folder, seen = f"{self.base}/{table}/{uuid4().hex}", Observation()
        hashes = F.sum(F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns]).cast("decimal(38,0)"))
        rows.observe(seen, F.count(F.lit(1)).alias("rows"), hashes.alias("hashes")).write.partitionBy(*keys).format(form).save(folder)
        self.written[table] = (folder, f"{seen.get['rows']}:{seen.get['hashes']}:{rows.schema.simpleString()}")

    def write(self, table: str, rows: DataFrame, date_col: str | None = None, spread_cols: Sequence[str] = ()) -> None:
        """Write a table for the next release, with a folder per date if ``date_col`` is given.

        Dates are dealt to tasks in ranges of date and ``spread_cols``, which
        also divide a date that is too large for one task.
        """
        if date_col is not None:
            tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            rows = rows.repartitionByRange(tasks, date_col, *spread_cols)
        self._write(table, rows, "parquet", [date_col] if date_col else [])

    def write_lines(self, table: str, lines: DataFrame, keys: Sequence[str], inner_keys: Sequence[str] = ()) -> None:
        """Write the text column ``value`` for the next release, one line per row, in folders by ``keys``.

        ``inner_keys`` are for keys with few lines each, where a folder per key
        would cost more than its lines. They order the lines of a folder, and
        each line names its own: ``{"game_id":"0029600001","value":...}``.
        ``value`` must then be JSON.
        """
        if keys:
            tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            lines = lines.repartitionByRange(tasks, *keys, *inner_keys).sortWithinPartitions(*keys, *inner_keys)
        if inner_keys:
            named = F.to_json(F.struct(*inner_keys), {"ignoreNullFields": "false"})
            lines = lines.withColumn("value", F.concat(F.rtrim(named, F.lit("}")), F.lit(VALUE), "value", F.lit("}")))
        self._write(table, lines.select(*keys, "value"), "text", keys)

    def _discard(self, folder: str) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def publish(self) -> int:
        """Make everything written since the last call the current tables, at once; returns the release's number."""
        number, entries = self.latest()
        changed = {}
        for table, (folder, digest) in self.written.items():
            if table in entries and entries[table].digest == digest:
                self._discard(folder)
            else:
                changed[table] = (folder, digest)
        self.written = {}
        if not changed:
            return number
        return self.switch(changed)

    def switch(self, changed: dict[str, tuple[str, str]]) -> int:
        """Add a release in which the named tables have another folder and digest; returns its number."""
        number, entries = self.latest()
        tables = {name: (entry.folder, entry.digest) for name, entry in entries.items()} | changed
        self.spark.createDataFrame([(number + 1, tables)], RELEASE).coalesce(1).write.mode("append").json(f"{self.base}/releases")
        return number + 1

    def read(self, table: str, schema: T.StructType | str) -> DataFrame:
        """A table of the latest release; empty before its first."""
        _, entries = self.latest()
        nothing = self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(entries[table].folder).select(nothing.columns) if table in entries else nothing

    def read_lines(self, table: str, keys: Sequence[str]) -> DataFrame:
        """The lines of a table of the latest release as ``value``, with their keys as strings."""
        _, entries = self.latest()
        if table not in entries:
            return self.spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in ("value", *keys)]))
        folder = entries[table].folder
        outer = self.spark.read.text(folder).columns if keys else ["value"]
        lines = self.spark.read.schema(T.StructType([T.StructField(c, T.StringType()) for c in outer])).text(folder)
        inner = [k for k in keys if k not in outer]
        if not inner:
            return lines.select("value", *keys)
        named = {k: F.get_json_object("value", f"$.{k}") for k in inner}
        start = F.instr("value", F.lit(VALUE)) + len(VALUE)
        return lines.withColumns(named | {"value": F.substring("value", start, F.length("value") - start)}).select("value", *keys)
