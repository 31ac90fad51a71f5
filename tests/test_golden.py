"""Boundary rows through every batch operator, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logtables.operators import alerts, dashboards, metrics, normalize
from tests.rows import GOLDEN, topic, wire


def rows_at(i, status):
    return wire(f"2025-01-01T10:00:{i:02d}Z", "INFO", "web", status, 10)


def t(hh, mm, ss=0, us=0):
    return dt.datetime(2025, 1, 1, hh, mm, ss, us)


@pytest.fixture(scope="module")
def logs(spark):
    return normalize.normalize_logs(topic(spark, GOLDEN)).cache()


def test_normalize_keeps_timed_rows_in_order(logs):
    assert sorted(r["offset"] for r in logs.collect()) == [0, 1, 2, 3, 4, 5, 6]
    edge = logs.where(F.col("offset") == 1).first()
    assert edge["event_time"] == t(10, 0, 59, 999999)


def test_untimed_rejects_cover_the_rest(spark):
    rejects = normalize.untimed_rejects(topic(spark, GOLDEN)).collect()
    assert [(r["offset"], r["reason"], r["raw_time"]) for r in rejects] == [(7, "bad_time", "junk")]


def test_alerts_on_status_or_latency(logs):
    fixed = F.lit(dt.datetime(2025, 1, 2)).cast("timestamp")
    rows = alerts.detect_alerts(logs, keys=("offset",), alert_time=fixed).collect()
    assert sorted(r["offset"] for r in rows) == [1, 3, 5, 6]
    assert {r["alert_time"] for r in rows} == {dt.datetime(2025, 1, 2)}


def test_one_minute_metrics(logs):
    rows = metrics.service_metrics(logs).collect()
    got = {(r["window_start"], r["service"]): (r["events"], r["errors"], r["latency_ms"]) for r in rows}
    assert got == {
        (t(10, 0), "auth"): (2, 1, None),
        (t(10, 0), "web"): (2, 1, 200.0),
        (t(10, 0), None): (1, 0, 2500.0),
        (t(10, 1), "web"): (2, 0, 2000.5),
    }
    assert all(r["window_end"] - r["window_start"] == dt.timedelta(minutes=1) for r in rows)


def test_level_counts_order(logs):
    rows = [(r["log_level"], r["count"]) for r in dashboards.level_counts(logs).collect()]
    assert rows == [("INFO", 4), ("ERROR", 2), ("WARN", 1)]


def test_metric_panels(logs):
    m = metrics.service_metrics(logs)
    assert [tuple(r) for r in dashboards.events_by_service(m).collect()] == [("auth", 2), ("web", 4), (None, 1)]
    assert [tuple(r) for r in dashboards.errors_by_service(m).collect()] == [("auth", 1), ("web", 1), (None, 0)]
    assert [tuple(r) for r in dashboards.latest_errors(m).collect()] == [
        ("auth", 1, t(10, 0)),
        ("web", 0, t(10, 1)),
        (None, 0, t(10, 0)),
    ]
    assert [tuple(r) for r in dashboards.top_services_by_volume(m, n=2).collect()] == [(1, "web", 4), (2, "auth", 2)]


def test_errors_by_hour_uses_level(logs):
    rows = sorted(tuple(r) for r in dashboards.errors_by_hour(logs).collect())
    assert rows == [("auth", 10, 1), ("web", 10, 1)]


def test_error_rate_rule(logs):
    rows = sorted((r["service"], r["errors"], r["events"]) for r in alerts.error_rate_alerts(logs).collect())
    assert rows == [("auth", 1, 2), ("web", 1, 4)]


@pytest.mark.parametrize("events, alerting", [(20, False), (19, True)])
def test_error_rate_boundary(spark, events, alerting):
    payloads = [rows_at(i, 500 if i == 0 else 200) for i in range(events)]
    logs = normalize.normalize_logs(topic(spark, payloads))
    assert (alerts.error_rate_alerts(logs).count() == 1) is alerting


def test_time_range_is_inclusive(logs):
    inside = dashboards.time_range(logs, "2025-01-01T10:00:00Z", "2025-01-01T10:01:00Z")
    assert sorted(r["offset"] for r in inside.collect()) == [0, 1, 2, 4, 5, 6]
