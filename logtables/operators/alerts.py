"""Alert rules: failed or slow requests, slow requests of critical services, high error rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtables.functions.times import floor_time
from logtables.operators.joins import semi_join_small
from logtables.operators.metrics import is_error, service_metrics
from logtables.schemas import ALERT_COLUMNS, LATENCY_THRESHOLD_MS


def is_slow(threshold_ms: int = LATENCY_THRESHOLD_MS, latency: str = "latency_ms") -> Column:
    """Latency strictly above the threshold."""
    return F.col(latency) > F.lit(threshold_ms)


def alert_condition(threshold_ms: int = LATENCY_THRESHOLD_MS) -> Column:
    """Failed or slow.  A null on one side does not hide a true other side."""
    return is_error() | is_slow(threshold_ms)


def detect_alerts(
    logs: DataFrame,
    threshold_ms: int = LATENCY_THRESHOLD_MS,
    keys: Sequence[str] = (),
    alert_time: Column | None = None,
) -> DataFrame:
    """One alert per log row with status >= 500 or latency above ``threshold_ms``.

    ``alert_time`` defaults to the processing time of the query (one value per batch).
    """
    stamp = (alert_time if alert_time is not None else F.current_timestamp()).alias("alert_time")
    columns = [stamp if c == "alert_time" else F.col(c) for c in ALERT_COLUMNS]
    return logs.where(alert_condition(threshold_ms)).select(*keys, *columns)


def critical_latency_alerts(
    logs: DataFrame, catalog: DataFrame, threshold_ms: int = LATENCY_THRESHOLD_MS
) -> DataFrame:
    """Slow requests of services the catalog marks critical, matched on the exact service text."""
    critical = catalog.where(F.col("critical")).select("service")
    slow = logs.where(is_slow(threshold_ms) & F.col("service").isNotNull())
    return semi_join_small(slow, critical, "service").select(
        "id", "event_time", "service", "latency_ms", "host", "request_id"
    )


def error_rate_alerts(logs: DataFrame, window: str = "10 minutes", percent: float = 5) -> DataFrame:
    """Windows of a service whose error rate is strictly above ``percent``."""
    return (
        service_metrics(logs, window)
        .where(F.col("errors") * F.lit(100) > F.col("events") * F.lit(percent))
        .select(
            "window_start",
            "window_end",
            "service",
            "events",
            "errors",
            (F.col("errors") / F.col("events")).alias("error_rate"),
        )
    )


def alert_counts(logs: DataFrame, threshold_ms: int = LATENCY_THRESHOLD_MS) -> DataFrame:
    """Alerts per UTC hour and service, split by cause; a row with both causes counts once in each."""
    return (
        logs.where(alert_condition(threshold_ms))
        .groupBy(floor_time("event_time", 3600).alias("hour"), F.col("service"))
        .agg(
            F.count(F.lit(1)).alias("alerts"),
            F.count_if(is_error()).alias("status_alerts"),
            F.count_if(is_slow(threshold_ms)).alias("latency_alerts"),
        )
    )
