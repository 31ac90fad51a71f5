"""Replay-safe appends, date-partitioned tables and the history load."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from logtables.plans import folder_jobs
from logtables.sinks.tables import append_batch, partition_logs_by_date
from tests.plans import plan_text


def _files(path):
    return sorted(os.path.relpath(os.path.join(d, f), path) for d, _, fs in os.walk(path) for f in fs)


def test_replayed_batch_replaces_itself(spark):
    path = f"{tempfile.mkdtemp(prefix='append-')}/t"
    df = spark.range(10).withColumnRenamed("id", "rowId")
    assert append_batch(df, path, "s", 0) == 10
    assert append_batch(df, path, "s", 0) == 10
    assert append_batch(df.where("rowId < 3"), path, "s", 1) == 3
    before = _files(path)
    assert append_batch(df.limit(0), path, "s", 2) == 0
    assert _files(path) == before
    table = spark.read.parquet(path)
    assert table.columns == ["row_id", "source", "batch_id"]
    assert table.count() == 13


def test_failed_append_raises(spark):
    root = tempfile.mkdtemp(prefix="append-fail-")
    blocked = f"{root}/file"
    with open(blocked, "w") as handle:
        handle.write("a file where the table should go")
    with pytest.raises(Exception):
        append_batch(spark.range(3), blocked, "s", 0)


def test_partitioned_by_date_prunes(spark, sf001):
    path = f"{tempfile.mkdtemp(prefix='by-date-')}/logs"
    store = folder_jobs.log_store(spark, sf001)
    partition_logs_by_date(store, path)
    back = spark.read.parquet(path)
    assert back.count() == store.count()
    day = back.where(F.col("event_date") == F.lit("2026-03-05").cast("date"))
    plan = plan_text(day)
    assert "PartitionFilters: [isnotnull(event_date" in plan
    expected = store.where(F.to_date(F.col("event_time")) == F.lit("2026-03-05").cast("date")).count()
    assert day.count() == expected


def test_bounded_table_keeps_only_conforming_rows(spark):
    from logtables.operators import normalize
    from logtables.schemas import RAW_LOG_TEXT_LIMITS
    from tests.rows import topic, wire

    payloads = [
        wire("2025-01-01T10:00:00Z", "INFO", "web", 200, 1),
        wire("2025-01-01T10:00:01Z", "INFO", "x" * 101, 200, 1),
    ]
    logs = normalize.normalize_logs(topic(spark, payloads))
    root = tempfile.mkdtemp(prefix="bounded-")
    written = append_batch(
        logs, f"{root}/raw", "live", 0, limits=RAW_LOG_TEXT_LIMITS, rejects_path=f"{root}/rejects"
    )
    assert written == 1
    rejects = spark.read.parquet(f"{root}/rejects").collect()
    assert [(r["offset"], r["column"], r["length"]) for r in rejects] == [(1, "service", 101)]
