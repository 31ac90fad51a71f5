"""Incidents, silent periods, failure reports, the metrics audit and the clean log table on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest

from logtables.operators import reference_sql
from logtables.operators.consolidate import consolidate_logs
from logtables.operators.failures import correlated_failures, new_failures
from logtables.operators.metrics import audit_stored_metrics
from logtables.operators.outages import incidents, silent_periods
from logtables.plans.consolidation import clean_logs, run_consolidation
from logtables.plans.layout import Tables
from logtables.schemas import LOG
from logtables.session import run_dir
from tests.compare import assert_same_rows
from tests.rows import topic, wire

BASE = dt.datetime(2025, 1, 1)
LOGS = "id bigint, event_time timestamp, service string, status int, latency_ms int, msg string, user_id string, host string"


def at(seconds):
    return BASE + dt.timedelta(seconds=seconds)


def stored(spark, rows):
    """Rows of (seconds, service, status) or more columns, numbered from 1."""
    filled = [(k, at(r[0]), *r[1:], *[None] * (7 - len(r))) for k, r in enumerate(rows, 1)]
    return spark.createDataFrame(filled, LOGS)


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame([("web", "shop"), ("idle", "core")], "service string, team string").selectExpr(
        "service", "team", "'standard' AS tier", "false AS critical"
    )


def test_incidents_end_after_a_gap_of_more_than_ten_minutes(spark, catalog):
    logs = stored(
        spark,
        [
            (0, "web", 500, None, None, "u1", "h1"),
            (600, "web", None, 2001, None, "u1", "h2"),
            (1201, "web", 503, None, None, "u2", None),
            (1201, "Web", 500),
            (700, None, 500),
            (1300, None, 500),
            (650, "web", 200, 2000),
        ],
    )
    assert_same_rows(
        incidents(logs, catalog).select("service", "start_time", "end_time", "alerts", "users", "hosts", "team").collect(),
        [
            ("web", at(0), at(600), 2, 1, 2, "shop"),
            ("web", at(1201), at(1201), 1, 1, 0, "shop"),
            ("Web", at(1201), at(1201), 1, 0, 0, None),
            (None, at(700), at(1300), 2, 0, 0, None),
        ],
    )


def test_silence_is_measured_within_the_span_of_all_logs(spark, catalog):
    logs = stored(spark, [(0, "other", 200), (600, "web", 200), (1201, "web", 200), (1900, None, 200)])
    assert_same_rows(
        silent_periods(logs, catalog).collect(),
        [
            ("web", at(600), at(1201), False, "shop"),
            ("web", at(1201), at(1900), True, "shop"),
            ("idle", at(0), at(1900), True, "core"),
        ],
    )
    assert silent_periods(logs.limit(0), catalog).collect() == []


def test_failures_that_differ_in_numbers_are_one_kind(spark):
    logs = stored(
        spark,
        [
            (5, "web", 500, None, "timeout after 30ms\n at line 7", None, "h1"),
            (5, "web", 502, None, "timeout after 4000ms", None, "h1"),
            (9, "web", 500, None, "", None, "h2"),
            (1, "web", 500),
            (1, "web", 404, None, "timeout after 1ms"),
        ],
    )
    assert_same_rows(
        new_failures(logs).collect(),
        [("web", "timeout after #ms", at(5), at(5), 1, 2, 1), ("web", "", at(9), at(9), 3, 1, 1)],
    )


def test_services_that_fail_together(spark):
    rows = [(0, "b", 500), (1, "b", 500), (599, "a", 500), (600, "b", 500), (601, None, 500), (1200, "c", 500)]
    assert_same_rows(correlated_failures(stored(spark, rows)).collect(), [("a", "b", 1, 2, 1, 0.5)])


def test_audit_names_windows_with_other_counts(spark):
    logs = stored(spark, [(0, "web", 500), (1, "web", 200), (60, None, 200), (120, "api", 200)])
    minute = dt.timedelta(minutes=1)
    rows = [
        (1, at(0), at(0) + minute, "web", 1, 1, None),
        (2, at(0), at(0) + minute, "web", 1, 1, None),
        (3, at(60), at(60) + minute, None, 1, 0, 5.0),
        (4, at(180), at(180) + minute, "api", 3, 0, 5.0),
    ]
    schema = "id bigint, window_start timestamp, window_end timestamp, service string, events bigint, errors bigint, latency_ms double"
    assert_same_rows(
        audit_stored_metrics(logs, spark.createDataFrame(rows, schema)).collect(),
        [(at(0), "web", 2, 1, 1, 1), (at(120), "api", 1, None, 0, None), (at(180), "api", None, 3, None, 0)],
    )


def test_copies_become_one_event_named_after_the_first(spark):
    def row(source, ref, service, level="info"):
        return (source, ref, BASE, level, service, *[None] * 9)

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LOG.fields)
    rows = [row("live", "10:2", " Web "), row("live", "9:11", "web", "INFO"), row("history", "00", "WEB"), row("history", "b", "\tÄ"), row("history", "a", "  ")]
    found = consolidate_logs(spark.createDataFrame(rows, f"source string, ref string, {fields}"))
    assert sorted(tuple(r)[:6] for r in found.select("ref", "copies", "source", "level", "service", "event_time").na.fill("-").collect()) == [
        ("9:11", 3, "live", "INFO", "web", BASE),
        ("a", 1, "history", "INFO", "-", BASE),
        ("b", 1, "history", "INFO", "\tÄ", BASE),
    ]


def test_a_rerun_replaces_the_clean_table(spark):
    tables = Tables(run_dir(spark, "consolidation-test"))
    fields = "timestamp string, level string, service string, path string, status int, latencyMs bigint, msg string, userId string"
    documents = spark.createDataFrame(
        [("d1", "2025-01-01T10:00:00Z", "INFO", "web", *[None] * 9), ("d2", "junk", *[None] * 11)],
        f"_id string, {fields}, host string, ip string, requestId string, sessionId string",
    )
    records = topic(spark, [wire("2025-01-01T10:00:00Z", "INFO", "web", 200, 10), wire("junk", "INFO", "web", 200, 10)])
    assert run_consolidation(records, documents, tables) == {"clean_logs": 2, "untimed_rejects": 2}
    assert run_consolidation(records, documents.limit(0), tables) == {"clean_logs": 1, "untimed_rejects": 1}
    assert [r["source"] for r in clean_logs(spark, tables).collect()] == ["live"]
