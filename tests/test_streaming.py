"""Streaming jobs: final results against expected-result SQL, across batch splits and a restart."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from courtside.sources.releases import Releases
from courtside.streaming import jobs
from tests.compare import assert_same
from tests.conftest import data_root, duck

STREAMS = {
    "player_log_upsert": (jobs.player_log_upsert, jobs.STREAM_PLAYER_LOG_UPSERT_SQL, ["player_game_logs"]),
    "daily_scoring": (jobs.daily_scoring, jobs.STREAM_DAILY_SCORING_SQL, ["player_game_logs"]),
    "late_record_report": (
        jobs.late_record_report,
        jobs.STREAM_LATE_RECORD_REPORT_SQL,
        ["player_game_logs", "team_game_logs"],
    ),
    "box_score_latest": (jobs.box_score_latest, jobs.STREAM_BOX_SCORE_LATEST_SQL, ["box_score_docs"]),
    "triple_double_alerts": (jobs.triple_double_alerts, jobs.STREAM_TRIPLE_DOUBLE_ALERTS_SQL, ["player_game_logs"]),
}


def _split_landing(spark, source_root: str, names: list[str], parts: int) -> tuple[str, list[str]]:
    """Copy tables into ``parts`` shuffled files each; returns (root, staged file folders)."""
    root = tempfile.mkdtemp(prefix="courtside-stream-")
    staged = []
    for name in names:
        df = spark.read.parquet(f"{source_root}/{name}.parquet")
        chunks = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts))).repartition(parts, "_part")
        out = os.path.join(root, f"_staging_{name}")
        chunks.drop("_part").write.parquet(out)
        staged.append(out)
    return root, staged


def _release(root: str, name: str, staging: str, files: list[str]) -> None:
    target = os.path.join(root, f"{name}.parquet")
    os.makedirs(target, exist_ok=True)
    for f in files:
        os.link(os.path.join(staging, f), os.path.join(target, f))


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STREAMS))
def test_stream_matches_expected_after_restart(spark, name, size):
    job, sql, tables_used = STREAMS[name]
    source = data_root(size)
    root, staged = _split_landing(spark, source, tables_used, parts=4)
    halves = []
    for table, staging in zip(tables_used, staged):
        files = sorted(f for f in os.listdir(staging) if f.endswith(".parquet"))
        halves.append((table, staging, files[: len(files) // 2], files[len(files) // 2 :]))
    # First run sees half of the files, in several micro-batches; then the job stops.
    for table, staging, first, _ in halves:
        _release(root, table, staging, first)
    job(spark, root, max_files_per_trigger=1).count()
    # The rest arrives; the restarted job resumes from its checkpoint.
    for table, staging, _, rest in halves:
        _release(root, table, staging, rest)
    result = job(spark, root, max_files_per_trigger=1)
    assert_same(result, duck(root), sql)
    # Running again with no new input changes nothing.
    assert_same(job(spark, root), duck(root), sql)


def test_upsert_sink_keeps_one_row_per_key_and_refuses_another_bucket_count(spark):
    from courtside.streaming.upsert import KeyedUpsertSink, read_upserted

    path = os.path.join(tempfile.mkdtemp(prefix="courtside-sink-"), "target")
    # Made-up keyed rows: the later fetch of key 1 must win, an older one must not.
    first = spark.createDataFrame([(1, 10, 5), (2, 20, 5)], "k bigint, v bigint, ts bigint")
    KeyedUpsertSink(path, ["k"], "ts", buckets=16)(first, 0)
    newer = spark.createDataFrame([(1, 11, 6), (2, 19, 4)], "k bigint, v bigint, ts bigint")
    KeyedUpsertSink(path, ["k"], "ts", buckets=16)(newer, 1)
    got = sorted((r.k, r.v) for r in read_upserted(spark, path, first.schema).collect())
    assert got == [(1, 11), (2, 20)]
    # A batch that stops before its release leaves the stored rows as they are.
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Releases, "switch", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            KeyedUpsertSink(path, ["k"], "ts", buckets=16)(newer.withColumn("ts", F.lit(9).cast("long")), 2)
    assert sorted((r.k, r.v) for r in read_upserted(spark, path, first.schema).collect()) == got
    for buckets in (2, 32):
        with pytest.raises(ValueError, match="buckets"):
            KeyedUpsertSink(path, ["k"], "ts", buckets=buckets)(newer, 2)


def test_delays_count_fractions_of_a_second(spark):
    from courtside.streaming.jobs import DAY_MICROS, _delay_micros

    times = spark.sql("SELECT DATE'2024-01-01' AS d, explode(array(TIMESTAMP'2024-01-04 00:00:00Z', TIMESTAMP'2024-01-04 00:00:00.5Z')) AS t")
    assert [r[0] for r in times.select(_delay_micros("t", "d") > 3 * DAY_MICROS).collect()] == [False, True]
