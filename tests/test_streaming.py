"""Structured Streaming: watermark emission, late drops, restart and replay of micro-batches."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from logtables.plans import live
from logtables.plans.layout import Tables, read_sink
from logtables.schemas import TOPIC
from logtables.sources.topic import read_topic_stream
from logtables.streaming.late import late_drops
from logtables.streaming.writers import start_table_stream
from tests.rows import record, wire

# Event times (minute, second) added per step; one service, as a restart after each step.
STEPS = [
    [(0, 10), (0, 50), (1, 0)],
    [(4, 0), (0, 30)],
    [(7, 30)],
    [(0, 40), (2, 10)],
    [(20, 0)],
]
EMITTED_AFTER = [
    {},
    {},
    {0: 3, 1: 1},
    {0: 3, 1: 1},
    {0: 3, 1: 1, 2: 1, 4: 1, 7: 1},
]


def _step_rows(step: int, times):
    base = step * 10
    rows = []
    for i, (minute, second) in enumerate(times):
        payload = wire(f"2025-01-01T10:{minute:02d}:{second:02d}Z", "INFO", "web", 200, 10)
        rows.append(record(payload, base + i, appended=dt.datetime(2025, 1, 1, 11, step, i, tzinfo=dt.timezone.utc)))
    return rows


def _emitted(spark, tables):
    table = read_sink(spark, tables.service_metrics)
    if table is None:
        return {}
    return {r["window_start"].minute: r["events"] for r in table.collect()}


def test_watermark_script(spark):
    root = tempfile.mkdtemp(prefix="stream-script-")
    landing, tables, checkpoints = f"{root}/landing", Tables(f"{root}/tables"), f"{root}/checkpoints"
    for step, times in enumerate(STEPS):
        spark.createDataFrame(_step_rows(step, times), TOPIC).coalesce(1).write.mode("append").parquet(landing)
        job = live.start_live(
            read_topic_stream(spark, landing), tables, checkpoints, sinks=("raw_logs", "service_metrics")
        )
        job.await_all()
        assert _emitted(spark, tables) == EMITTED_AFTER[step], f"after step {step + 1}"
        assert job.rows_dropped_as_late()["service_metrics"] == (1 if step == 3 else 0)
    raw = spark.read.parquet(tables.raw_logs)
    assert raw.count() == 9
    drops = late_drops(raw).collect()
    assert [(r["event_time"].minute, r["event_time"].second) for r in drops] == [(0, 40)]


def test_crash_after_write_replays_without_duplicates(spark):
    root = tempfile.mkdtemp(prefix="stream-crash-")
    landing = f"{root}/landing"
    payloads = [wire(f"2025-01-01T10:00:{i:02d}Z", "INFO", "web", 200, 10) for i in range(5)]
    spark.createDataFrame([record(p, i) for i, p in enumerate(payloads)], TOPIC).write.parquet(landing)
    stream = live.live_logs(read_topic_stream(spark, landing)).select("ref", "event_time")
    table, checkpoint = f"{root}/raw", f"{root}/checkpoint"

    def crash(batch_id, rows):
        raise RuntimeError("made-up crash after the write, before the batch commits")

    with pytest.raises(StreamingQueryException):
        start_table_stream(stream, table, checkpoint, "live", on_batch=crash).awaitTermination()
    assert spark.read.parquet(table).count() == 5
    start_table_stream(stream, table, checkpoint, "live").awaitTermination()
    assert spark.read.parquet(table).count() == 5


def test_failed_write_stops_the_query(spark):
    root = tempfile.mkdtemp(prefix="stream-fail-")
    landing = f"{root}/landing"
    payload = wire("2025-01-01T10:00:00Z", "INFO", "web", 200, 10)
    spark.createDataFrame([record(payload, 0)], TOPIC).write.parquet(landing)
    blocked = f"{root}/not-a-folder"
    with open(blocked, "w") as handle:
        handle.write("a file where the table should go")
    stream = live.live_logs(read_topic_stream(spark, landing)).select("ref", "event_time")
    with pytest.raises(StreamingQueryException):
        start_table_stream(stream, blocked, f"{root}/checkpoint", "live").awaitTermination()
    assert os.path.isfile(blocked)


def test_stream_alerts_have_one_time_per_batch(spark, sf0001):
    from logtables.plans import folder_jobs

    alerts = folder_jobs.stream_alerts(spark, sf0001)
    assert alerts.select("alert_time").distinct().count() == 1
    assert alerts.where(F.col("status") >= 500).count() + alerts.where(
        (F.col("status") < 500) | F.col("status").isNull()
    ).count() == alerts.count()


def test_one_failing_query_stops_the_job(spark):
    root = tempfile.mkdtemp(prefix="stream-job-fail-")
    landing = f"{root}/landing"
    payload = wire("2025-01-01T10:00:00Z", "ERROR", "web", 500, 10)
    spark.createDataFrame([record(payload, 0)], TOPIC).write.parquet(landing)
    tables = Tables(f"{root}/tables")
    os.makedirs(tables.root)
    with open(tables.alerts, "w") as handle:
        handle.write("a file where the alerts table should go")
    job = live.start_live(read_topic_stream(spark, landing), tables, f"{root}/checkpoints", trigger="1 second")
    with pytest.raises(StreamingQueryException):
        job.await_all()
    assert not any(q.isActive for q in job.queries.values())


def test_raw_stream_quarantines_untimed_records(spark):
    root = tempfile.mkdtemp(prefix="stream-quarantine-")
    landing = f"{root}/landing"
    payloads = [wire("2025-01-01T10:00:00Z", "INFO", "web", 200, 10), wire("junk", "INFO", "web"), "{", None]
    spark.createDataFrame([record(p, i) for i, p in enumerate(payloads)], TOPIC).write.parquet(landing)
    tables = Tables(f"{root}/tables")
    for _ in range(2):
        stream = read_topic_stream(spark, landing)
        live.start_live(stream, tables, f"{root}/checkpoints", sinks=("raw_logs",)).await_all()
    assert spark.read.parquet(tables.raw_logs).count() == 1
    quarantine = sorted((r["offset"], r["reason"]) for r in spark.read.parquet(tables.untimed).collect())
    assert quarantine == [(1, "bad_time"), (2, "unparsable"), (3, "unparsable")]


def test_redelivery_in_a_later_batch_is_dropped(spark):
    from logtables.streaming.dedupe import start_deduplicated_stream

    root = tempfile.mkdtemp(prefix="stream-dedupe-")
    landing, table = f"{root}/landing", f"{root}/raw"
    first = wire("2025-01-01T10:00:00Z", "INFO", "web", 200, 10)
    other = wire("2025-01-01T10:00:01Z", "INFO", "web", 200, 11)
    late = wire("2025-01-01T09:00:00Z", "INFO", "web", 200, 12)
    at = dt.datetime(2025, 1, 1, 11, 0, tzinfo=dt.timezone.utc)
    steps = [
        [record(first, 0, appended=at), record(first, 1, appended=at + dt.timedelta(seconds=1))],
        [
            record(first, 2, appended=at + dt.timedelta(seconds=5)),
            record(other, 3, appended=at + dt.timedelta(seconds=6)),
            record(late, 4, appended=at - dt.timedelta(hours=1)),
        ],
    ]
    for rows in steps:
        spark.createDataFrame(rows, TOPIC).coalesce(1).write.mode("append").parquet(landing)
        start_deduplicated_stream(
            read_topic_stream(spark, landing),
            table,
            f"{root}/digests",
            f"{root}/checkpoint",
            "live",
            lambda records: live.live_logs(records).select("ref", "latency_ms"),
        ).awaitTermination()
    kept = sorted((r["latency_ms"], r["ref"].split(":")[1]) for r in spark.read.parquet(table).collect())
    assert kept == [(10, "0"), (11, "3"), (12, "4")]


def test_file_stream_cap_per_trigger(spark):
    root = tempfile.mkdtemp(prefix="stream-cap-")
    landing, table = f"{root}/landing", f"{root}/raw"
    for step in range(3):
        rows = [record(wire(f"2025-01-01T10:0{step}:00Z", "INFO", "web", 200, 1), step)]
        spark.createDataFrame(rows, TOPIC).coalesce(1).write.mode("append").parquet(landing)
    stream = live.live_logs(read_topic_stream(spark, landing, max_files_per_trigger=1)).select("ref")
    start_table_stream(stream, table, f"{root}/checkpoint", "live").awaitTermination()
    batches = spark.read.parquet(table).groupBy("batch_id").count().collect()
    assert sorted(r["count"] for r in batches) == [1, 1, 1]


def test_stream_state_partitions_chosen_per_query(spark):
    root = tempfile.mkdtemp(prefix="stream-partitions-")
    landing = f"{root}/landing"
    payload = wire("2025-01-01T10:00:00Z", "INFO", "web", 200, 10)
    spark.createDataFrame([record(payload, 0)], TOPIC).write.parquet(landing)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    logs = live.live_logs(read_topic_stream(spark, landing))
    query = live.stream_metrics_to_table(logs, Tables(f"{root}/tables"), f"{root}/checkpoints", shuffle_partitions=3)
    query.awaitTermination()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    operators = [op for p in query.recentProgress for op in (p.stateOperators or [])]
    assert operators and {op.numShufflePartitions for op in operators} == {3}
