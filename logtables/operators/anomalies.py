"""Latency anomalies: minutes that are far slower than the service's recent past.

The comparison runs on one-minute metrics, not on raw rows: a service has at most one row per
minute, so the trailing window per service is bounded by the time span whatever the traffic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtables.operators.metrics import service_metrics


def latency_anomalies(
    logs: DataFrame,
    lookback_minutes: int = 60,
    min_history: int = 10,
    deviations: float = 3.0,
) -> DataFrame:
    """One-minute windows whose mean latency exceeds the mean of the service's earlier windows in the
    last ``lookback_minutes`` by more than ``deviations`` sample standard deviations.

    Only windows with at least ``min_history`` earlier windows that had a latency, and a positive
    deviation among them, are judged.
    """
    minutes = service_metrics(logs).where(F.col("latency_ms").isNotNull())
    at = F.unix_seconds("window_start")
    trailing = Window.partitionBy("service").orderBy(at).rangeBetween(-lookback_minutes * 60, -60)
    judged = minutes.select(
        "window_start",
        "service",
        "latency_ms",
        F.avg("latency_ms").over(trailing).alias("baseline_ms"),
        F.stddev_samp("latency_ms").over(trailing).alias("baseline_sd"),
        F.count("latency_ms").over(trailing).alias("history"),
    )
    return judged.where(
        (F.col("history") >= F.lit(min_history))
        & (F.col("baseline_sd") > F.lit(0.0))
        & (F.col("latency_ms") > F.col("baseline_ms") + F.lit(deviations) * F.col("baseline_sd"))
    ).select(
        "window_start",
        "service",
        "latency_ms",
        "baseline_ms",
        "baseline_sd",
        ((F.col("latency_ms") - F.col("baseline_ms")) / F.col("baseline_sd")).alias("z_score"),
    )
