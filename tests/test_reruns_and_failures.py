"""Reruns replace all they wrote, a failing stream ends the backfill beside it, sources fail loudly."""

from __future__ import annotations

import gzip
import time

import pytest

from logtables.operators.metrics import service_metrics, sliding_service_metrics
from logtables.operators.normalize import field_type_errors, normalize_documents, normalize_logs, parse_json_logs, untimed_rejects
from logtables.plans.folder_jobs import log_documents, log_store

DOCUMENT = "_id string, timestamp string, service string, status int, latencyMs long"


def test_text_after_the_object_makes_a_payload_unparsable(spark):
    # made-up payloads, all but the first deliberately broken
    good = '{"service": "a", "status": "503", "timestamp": "2026-03-01T10:00:00Z"}'
    payloads = [f" {good}\n", f"{good} x", f"{good}{good}", f"{good},{good}", f"{good}] x", f"{good}] }}", good.replace('"', "'"), f"[{good}]", "null", ""]
    records = spark.createDataFrame([(0, k, text.encode()) for k, text in enumerate(payloads)], "partition int, offset long, value binary")
    decoded = {r["offset"]: r["service"] for r in parse_json_logs(records).collect()}
    assert decoded == {0: "a"} | dict.fromkeys(range(1, len(payloads)))
    assert [r["offset"] for r in normalize_logs(records).collect()] == [0]
    rejects = {r["offset"]: r["reason"] for r in untimed_rejects(records).collect()}
    assert rejects == dict.fromkeys(range(1, len(payloads)), "unparsable")
    assert [(r["offset"], r["field"]) for r in field_type_errors(records).collect()] == [(0, "status")]


def test_history_metrics_read_four_columns(spark, sf0001):
    plan = service_metrics(normalize_documents(log_documents(spark, sf0001)))._jdf.queryExecution().executedPlan().toString()
    read = plan.split("ReadSchema: struct<")[1].split(">")[0]
    assert {part.split(":")[0] for part in read.split(",")} == {"timestamp", "service", "status", "latencyMs"}


def test_sliding_metrics_equal_direct_windows(spark, sf0001):
    logs = log_store(spark, sf0001)
    found, direct = sliding_service_metrics(logs), service_metrics(logs, "5 minutes", "1 minute")
    assert found.schema.simpleString() == direct.schema.simpleString()
    assert found.exceptAll(direct).isEmpty() and direct.exceptAll(found).isEmpty()
