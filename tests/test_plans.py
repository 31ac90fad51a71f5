"""Plans the optimizer should pick: filters and columns reach the scan, no Python evaluation, top-k
limited before the shuffle, partial aggregation before every exchange."""

from __future__ import annotations

import pytest

from logtables.plans import folder_jobs
from tests.plans import plan_text

BATCH_QUERIES = [
    "time_range",
    "metrics_time_range",
    "level_counts",
    "events_by_service",
    "errors_by_service",
    "top_services_by_volume",
    "top_services_by_errors",
    "logs_by_hour",
    "errors_by_hour",
    "latest_errors",
    "latency_series",
    "volume_series",
    "service_metrics",
    "hourly_service_metrics",
    "sliding_service_metrics",
    "history_service_metrics",
    "service_rates",
    "dedupe_stored_metrics",
    "detect_alerts",
    "history_alerts",
    "error_rate_alerts",
    "alert_counts",
    "service_health",
    "latency_percentiles",
    "active_users_by_service",
    "slowest_requests",
    "top_error_messages",
    "endpoint_latency",
    "status_counts",
    "errors_by_host",
    "parse_json_logs",
    "normalize_logs",
    "untimed_rejects",
    "field_type_errors",
    "clean_documents",
    "parse_event_time",
    "normalize_documents",
    "redelivered_messages",
    "late_messages",
    "ingest_lag",
    "conform_to_table",
    "combine_live_and_history",
    "dashboards_both_paths",
    "live_service_metrics",
    "team_health",
    "catalog_coverage",
    "latency_anomalies",
    "session_activity",
]


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_in_plan(name, spark, sf0001):
    plan = plan_text(getattr(folder_jobs, name)(spark, sf0001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_time_filter_reaches_scan(spark, sf0001):
    plan = plan_text(folder_jobs.time_range(spark, sf0001))
    assert "PushedFilters: [IsNotNull(event_time), GreaterThanOrEqual(event_time," in plan


def test_window_start_filter_reaches_scan(spark, sf0001):
    plan = plan_text(folder_jobs.metrics_time_range(spark, sf0001))
    assert "GreaterThanOrEqual(window_start," in plan and "LessThanOrEqual(window_start," in plan


def test_level_counts_reads_one_column(spark, sf0001):
    plan = plan_text(folder_jobs.level_counts(spark, sf0001))
    assert "ReadSchema: struct<level:string>" in plan


@pytest.mark.parametrize("name", ["slowest_requests", "top_error_messages"])
def test_top_k_is_limited_before_the_shuffle(name, spark, sf0001):
    plan = plan_text(getattr(folder_jobs, name)(spark, sf0001), mode="simple")
    assert "WindowGroupLimit" in plan and ", Partial" in plan


@pytest.mark.parametrize("name", ["service_metrics", "service_health", "latest_errors", "redelivered_messages"])
def test_partial_aggregation_before_exchange(name, spark, sf0001):
    plan = plan_text(getattr(folder_jobs, name)(spark, sf0001), mode="simple")
    assert "partial_" in plan


def test_only_needed_json_fields_are_parsed(spark, sf0001):
    plan = plan_text(folder_jobs.ingest_lag(spark, sf0001), mode="simple")
    assert "latencyMs" not in plan
