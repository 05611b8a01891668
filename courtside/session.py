"""Session helpers: a tuned local session and the shared folders jobs write to."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "courtside",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    On a cluster, size ``shuffle_partitions`` to the data (about 128-256 MB per
    shuffle partition); AQE then coalesces small ones and splits skewed joins.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    # Day-partitioned tables have one folder per date; list them with a few
    # tasks per core rather than one task per folder.
    conf["spark.sql.sources.parallelPartitionDiscovery.parallelism"] = str(max(2 * shuffle_partitions, 16))
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` when the cluster names one; otherwise a
    folder inside the session's warehouse directory becomes the context's
    checkpoint directory, so reliable checkpoints and stream offsets survive
    executor loss.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = warehouse_root(spark) + "/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse directory, where loaded tables are kept."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its file system, the same from whatever folder a job is started."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(place).toString()


def tables_root(spark: SparkSession, source_root: str) -> str:
    """Folder for the tables loaded from one landing root.

    Each landing root gets its own folder (named by a digest of its path), so
    loads from different sources never mix and a rerun finds its own tables.
    """
    digest = hashlib.sha1(qualified(spark, source_root).encode()).hexdigest()[:12]
    return f"{warehouse_root(spark)}/courtside/{digest}"
