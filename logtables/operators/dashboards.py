"""Dashboard panels over the stored raw-log and metrics tables.

Range bounds are inclusive on both ends.  On metrics the range tests ``window_start`` alone, so a
window is in or out whole.  Filters are plain column comparisons, so they reach the Parquet scan
(and partition pruning when the table is partitioned by date).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtables.functions.times import to_utc_timestamp_literal, utc_hour

Bound = str | dt.datetime | None


def time_range(df: DataFrame, start: Bound = None, end: Bound = None, column: str = "event_time") -> DataFrame:
    """Rows with ``start <= column <= end``; a missing bound is open.

    On a table partitioned by ``event_date`` the days outside the range are not read.
    """
    low, high = to_utc_timestamp_literal(start), to_utc_timestamp_literal(end)
    if column == "event_time" and "event_date" in df.columns:
        if low is not None:
            df = df.where(F.col("event_date") >= F.to_date(low))
        if high is not None:
            df = df.where(F.col("event_date") <= F.to_date(high))
    if low is not None:
        df = df.where(F.col(column) >= low)
    if high is not None:
        df = df.where(F.col(column) <= high)
    return df


def metrics_time_range(metrics: DataFrame, start: Bound = None, end: Bound = None) -> DataFrame:
    """Metric rows whose window starts inside the range."""
    return time_range(metrics, start, end, "window_start")


def level_counts(logs: DataFrame, start: Bound = None, end: Bound = None) -> DataFrame:
    """Logs per level (exact text), largest first, ties by level with null last."""
    return (
        time_range(logs, start, end)
        .groupBy(F.col("level").alias("log_level"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("log_level").asc_nulls_last())
    )


def _service_totals(metrics: DataFrame, measure: str, total: str, start: Bound, end: Bound) -> DataFrame:
    return (
        metrics_time_range(metrics, start, end)
        .groupBy("service")
        .agg(F.sum(measure).cast("bigint").alias(total))
    )


def events_by_service(metrics: DataFrame, start: Bound = None, end: Bound = None) -> DataFrame:
    """Total events per service, ordered by service name (null last); volume plays no part in the order."""
    return _service_totals(metrics, "events", "total_events", start, end).orderBy(F.col("service").asc_nulls_last())


def errors_by_service(metrics: DataFrame, start: Bound = None, end: Bound = None) -> DataFrame:
    """Total errors per service, largest first, ties by service with null last."""
    return _service_totals(metrics, "errors", "total_errors", start, end).orderBy(
        F.col("total_errors").desc(), F.col("service").asc_nulls_last()
    )


def _top_services(metrics: DataFrame, measure: str, total: str, n: int, start: Bound, end: Bound) -> DataFrame:
    order = [F.col(total).desc(), F.col("service").asc_nulls_last()]
    # The limit keeps n rows per partition before one small final merge; the rank runs on n rows.
    top = _service_totals(metrics, measure, total, start, end).orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "service", total).orderBy("rank")


def top_services_by_volume(metrics: DataFrame, n: int = 5, start: Bound = None, end: Bound = None) -> DataFrame:
    """The ``n`` services with the most events, ranked from 1."""
    return _top_services(metrics, "events", "total_events", n, start, end)


def top_services_by_errors(metrics: DataFrame, n: int = 5, start: Bound = None, end: Bound = None) -> DataFrame:
    """The ``n`` services with the most errors, ranked from 1."""
    return _top_services(metrics, "errors", "total_errors", n, start, end)


def logs_by_hour(logs: DataFrame) -> DataFrame:
    """Logs per service and UTC hour of day, all dates merged."""
    return logs.groupBy("service", utc_hour("event_time").alias("hour")).agg(F.count(F.lit(1)).alias("count"))


def errors_by_hour(logs: DataFrame, level: str = "ERROR") -> DataFrame:
    """Logs whose level is exactly ``level`` per service and UTC hour of day; status plays no part."""
    return (
        logs.where(F.col("level") == F.lit(level))
        .groupBy("service", utc_hour("event_time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("errors"))
    )


def latest_errors(metrics: DataFrame, start: Bound = None, end: Bound = None) -> DataFrame:
    """Each service's errors in its latest window (ties: the row with most errors), by service.

    ``max`` over a (window_start, errors) struct picks that row in one partial aggregate, so no
    service's rows are ever gathered into one task.
    """
    latest = F.max(F.struct("window_start", "errors")).alias("latest")
    return (
        metrics_time_range(metrics, start, end)
        .groupBy("service")
        .agg(latest)
        .select("service", F.col("latest.errors").alias("errors"), F.col("latest.window_start").alias("time"))
        .orderBy(F.col("service").asc_nulls_last())
    )


def latency_series(metrics: DataFrame, start: Bound = None, end: Bound = None) -> DataFrame:
    """Mean latency of every metric row in the range, oldest window first."""
    return (
        metrics_time_range(metrics, start, end)
        .select(F.col("window_start").alias("time"), "service", F.col("latency_ms").alias("average_latency_ms"))
        .orderBy("time")
    )


def volume_series(metrics: DataFrame, start: Bound = None, end: Bound = None) -> DataFrame:
    """Event count of every metric row in the range, oldest window first."""
    return (
        metrics_time_range(metrics, start, end)
        .select(F.col("window_start").alias("time"), "service", F.col("events").alias("event_count"))
        .orderBy("time")
    )
