"""Payloads have to be standard JSON; catalog names match in their own case; ranges prune by day."""

from __future__ import annotations

import datetime as dt

from logtables.operators.catalog import catalog_coverage
from logtables.operators.dashboards import time_range
from logtables.operators.normalize import field_type_errors, parse_json_logs, untimed_rejects


def test_only_standard_json_is_decoded(spark):
    # made-up payloads, two of them deliberately broken
    payloads = ['{"service": "a", "latencyMs": 3}', "{'service': 'a'}", '{"service": "a", "latencyMs": NaN}']
    records = spark.createDataFrame([(0, k, text.encode()) for k, text in enumerate(payloads)], "partition int, offset long, value binary")
    rows = {r["offset"]: r for r in parse_json_logs(records).collect()}
    assert (rows[0]["service"], rows[0]["latencyMs"]) == ("a", 3)
    assert rows[1]["service"] is None
    assert rows[2]["latencyMs"] is None


def test_json_text_is_kept_as_written(spark):
    # made-up payloads with odd spacing, number forms, nesting and a repeated key
    payloads = [
        r'{"userId": 12.50, "service": { "a": [1, {"b": "}\""}] }, "status": "5\u00303", "latencyMs": 1e3, "msg": "\"level\": 7", "path": true}',
        '{"x": {"level": 1, "host": [2]}, "level": 1, "host": 3, "level": "INFO", "timestamp": 1.70e9, "status": 3000000000, "latencyMs": -5}',
        '{"level": 5, broken',
        '[{"level": 5}]',
    ]
    records = spark.createDataFrame([(0, k, text.encode()) for k, text in enumerate(payloads)], "partition int, offset long, value binary")
    errors = {(r["offset"], r["field"]): r["raw"] for r in field_type_errors(records).collect()}
    service = r'{ "a": [1, {"b": "}\""}] }'
    assert errors == {
        (0, "userId"): "12.50",
        (0, "service"): service,
        (0, "status"): r'"5\u00303"',
        (0, "latencyMs"): "1e3",
        (0, "path"): "true",
        (1, "host"): "3",
        (1, "timestamp"): "1.70e9",
        (1, "status"): "3000000000",
    }
    rows = {r["offset"]: r for r in parse_json_logs(records).collect()}
    assert [rows[0][c] for c in ("userId", "service", "path", "msg", "status")] == ["12.50", service, "true", '"level": 7', None]
    assert [rows[1][c] for c in ("level", "host", "timestamp", "latencyMs")] == ["INFO", "3", "1.70e9", -5]
    assert rows[2]["level"] is None and rows[3]["level"] is None
    rejects = {r["offset"]: (r["reason"], r["raw_time"]) for r in untimed_rejects(records).collect()}
    assert rejects[1] == ("bad_time", "1.70e9") and rejects[2] == ("unparsable", None)


def test_mixed_case_catalog_names_match(spark):
    logs = spark.createDataFrame([("Checkout-API",), ("checkout-api ",), ("other",)], "service string")
    catalog = spark.createDataFrame([("Checkout-API", "t", "critical", True), ("idle", "t", "internal", False)], "service string, team string, tier string, critical boolean")
    found = {(r["service"], r["catalog_service"], r["status"]) for r in catalog_coverage(logs, catalog).collect()}
    assert found == {
        ("Checkout-API", "Checkout-API", "exact"),
        ("checkout-api ", "Checkout-API", "variant"),
        ("other", None, "unknown"),
        (None, "idle", "silent"),
    }


def test_time_range_prunes_days(spark, tmp_path):
    rows = [(dt.datetime(2026, 3, day, 12), dt.date(2026, 3, day)) for day in (1, 2, 3)]
    path = str(tmp_path / "logs")
    spark.createDataFrame(rows, "event_time timestamp, event_date date").write.partitionBy("event_date").parquet(path)
    found = time_range(spark.read.parquet(path), "2026-03-02T00:00:00Z", "2026-03-02T23:00:00Z")
    assert found.count() == 1
    scan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in scan


def test_errors_behind_a_deeply_nested_value_are_found(spark):
    payload = '{"ctx":' + '{"a":[' * 60 + "1" + "]}" * 60 + ',"status":"503","host":12.50}'
    records = spark.createDataFrame([(0, 0, payload.encode())], "partition int, offset long, value binary")
    assert {(r["field"], r["raw"]) for r in field_type_errors(records).collect()} == {("status", '"503"'), ("host", "12.50")}
