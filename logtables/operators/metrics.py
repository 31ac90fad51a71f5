"""Windowed per-service traffic, error and latency metrics, and cleanup of stored metric rows.

Every aggregate here is algebraic (count, count of a condition, mean), so Spark aggregates each
partition before the shuffle and a hot service costs one partial row per task, not one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtables.schemas import ERROR_STATUS, METRIC_COLUMNS


def is_error(status: Column | str = "status") -> Column:
    """A failed request: status 500 or more.  A null status is no error."""
    status = F.col(status) if isinstance(status, str) else status
    return status >= F.lit(ERROR_STATUS)


def metric_aggregates(latency: str = "latency_ms") -> list[Column]:
    """``events`` (rows), ``errors`` (failed requests) and the mean of non-null latencies."""
    return [
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_error()).alias("errors"),
        F.avg(latency).cast("double").alias("latency_ms"),
    ]


def service_metrics(
    logs: DataFrame,
    window: str = "1 minute",
    slide: str | None = None,
    time_column: str = "event_time",
) -> DataFrame:
    """Events, errors and mean latency per epoch-aligned window and service.

    Windows are half-open, ``[start, start + window)``; with ``slide`` they overlap.  Service is
    grouped by exact text and a null service is its own group.  Only windows with rows appear.  On a
    stream with a watermark on ``time_column`` this is the stateful windowed aggregate.
    """
    bucket = F.window(time_column, window, slide) if slide else F.window(time_column, window)
    return (
        logs.groupBy(bucket.alias("window"), F.col("service"))
        .agg(*metric_aggregates())
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            *METRIC_COLUMNS[2:],
        )
    )


def hourly_service_metrics(logs: DataFrame) -> DataFrame:
    """Service metrics over one-hour windows."""
    return service_metrics(logs, "1 hour")


def sliding_service_metrics(logs: DataFrame, window: str = "5 minutes", slide: str = "1 minute") -> DataFrame:
    """Five-minute metrics that start every minute, for smoothed curves.

    ``window`` has to be a multiple of ``slide``: rows are summed per ``slide`` first, and only those few
    sums are copied into the windows that hold them.
    """
    steps = logs.groupBy(F.window("event_time", slide).alias("step"), "service").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_error()).alias("errors"),
        F.sum(F.col("latency_ms").cast("double")).alias("latency"),
        F.count("latency_ms").alias("timed"),
    )
    steps = steps.select(F.col("step.start").alias("start"), "service", "events", "errors", "latency", "timed")
    sums = steps.groupBy(F.window("start", window, slide).alias("window"), "service").agg(
        F.sum("events").alias("events"),
        F.sum("errors").alias("errors"),
        F.try_divide(F.sum("latency"), F.sum("timed")).alias("latency_ms"),
    )
    return sums.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *METRIC_COLUMNS[2:]
    )


def service_rates(metrics: DataFrame) -> DataFrame:
    """Each metric row with events per second of its window and its error rate (null for no events)."""
    seconds = (F.unix_micros("window_end") - F.unix_micros("window_start")) / F.lit(1_000_000.0)
    return metrics.select(
        "id",
        "window_start",
        "service",
        "events",
        "errors",
        F.try_divide(F.col("events").cast("double"), seconds).alias("events_per_second"),
        F.try_divide(F.col("errors").cast("double"), F.col("events")).alias("error_rate"),
    )


def dedupe_stored_metrics(metrics: DataFrame) -> DataFrame:
    """Stored metric rows with re-appended copies removed, keeping the copy with the smallest id.

    Copies agree on every metric column (nulls equal to nulls); rows of one window and service with
    other values are kept.
    """
    return metrics.groupBy(*METRIC_COLUMNS).agg(F.min("id").alias("id")).select("id", *METRIC_COLUMNS)


def audit_stored_metrics(logs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Windows of a service whose stored event or error counts differ from those of the logs.

    Re-appended copies of a metric row count once; the other rows of a window and service add up, since
    several jobs may each have written a part.  Where only one side has the window, the other's counts are null.
    """
    keys = ["window_start", "service"]
    logged = service_metrics(logs).select(*keys, F.col("events").alias("logged_events"), F.col("errors").alias("logged_errors"))
    stored = dedupe_stored_metrics(metrics).select(*keys, F.col("events").alias("stored_events"), F.col("errors").alias("stored_errors"))
    counts = ["logged_events", "stored_events", "logged_errors", "stored_errors"]
    # a union, unlike a join, brings null services together without ado
    both = logged.unionByName(stored, allowMissingColumns=True).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in counts])
    same = F.col("logged_events").eqNullSafe(F.col("stored_events")) & F.col("logged_errors").eqNullSafe(F.col("stored_errors"))
    return both.where(~same)


def repair_stored_metrics(logs: DataFrame, metrics: DataFrame) -> DataFrame:
    """The one-minute metrics table as it should be: counts of the logs where there are logs, stored counts elsewhere.

    ``change`` says how a window and service differs from what was stored: ``same`` or ``corrected`` counts, ``added`` where
    nothing was stored, ``unchecked`` where the logs are gone.  Re-appended copies count once and the other rows of a window
    add up; their latency is the mean weighted by events, over rows that have one.  Repairing the result again
    changes no count.
    """
    keys = ["window_start", "service"]
    values = ["events", "errors", "latency_ms"]
    logged = service_metrics(logs).select(*keys, F.struct(*values).alias("logged"))
    weight = F.when(F.col("latency_ms").isNotNull(), F.col("events"))
    mean = F.try_divide(F.sum(F.col("latency_ms") * weight), F.sum(weight)).alias("latency_ms")
    stored = dedupe_stored_metrics(metrics).groupBy(*keys).agg(F.sum("events").alias("events"), F.sum("errors").alias("errors"), mean)
    stored = stored.select(*keys, F.struct(*values).alias("stored"))
    # a union, unlike a join, brings null services together without ado
    both = logged.unionByName(stored, allowMissingColumns=True).groupBy(*keys).agg(F.max("logged").alias("logged"), F.max("stored").alias("stored"))
    same = (F.col("logged.events") == F.col("stored.events")) & (F.col("logged.errors") == F.col("stored.errors"))
    change = (
        F.when(F.col("logged").isNull(), "unchecked").when(F.col("stored").isNull(), "added").when(same, "same").otherwise("corrected")
    )
    kept = F.coalesce("logged", "stored")
    end = F.timestamp_micros(F.unix_micros("window_start") + F.lit(60_000_000))
    return both.select("window_start", end.alias("window_end"), "service", *[kept[v].alias(v) for v in values], change.alias("change"))
