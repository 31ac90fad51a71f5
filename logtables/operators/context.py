"""How a service was doing just before each of its alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtables.functions.times import floor_time
from logtables.operators.alerts import alert_condition
from logtables.schemas import LATENCY_THRESHOLD_MS

SLOT_SECONDS = 300


def alert_context(logs: DataFrame, metrics: DataFrame, threshold_ms: int = LATENCY_THRESHOLD_MS) -> DataFrame:
    """Each alert beside the newest metric row of its service whose window had ended by then.

    Of several rows with that window end the one with the greatest id counts; without any, its columns are null.  A null
    service matches null.  Alerts and metric rows are put in order within short slots of time, so a busy service is no
    single task; what a slot needs from before it is the newest row of the earlier slots, of which there is one each.
    """
    row = F.struct("window_end", F.col("id").alias("metric_id"), "events", "errors", F.col("latency_ms").alias("mean_latency_ms"))
    windows = metrics.select("service", F.col("window_end").alias("at"), row.alias("metric")).withColumn("slot", floor_time("at", SLOT_SECONDS))
    alerts = logs.where(alert_condition(threshold_ms)).select("service", F.col("event_time").alias("at"), F.struct("id", "event_time", "status", "latency_ms").alias("alert"))
    alerts = alerts.withColumn("slot", floor_time("at", SLOT_SECONDS))

    slots = windows.groupBy("service", "slot").agg(F.max("metric").alias("metric"))
    slots = slots.unionByName(alerts.select("service", "slot").distinct(), allowMissingColumns=True)
    slots = slots.groupBy("service", "slot").agg(F.max("metric").alias("metric"))
    earlier = Window.partitionBy("service").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    before = slots.select("service", "slot", F.col("slot").alias("at"), F.max("metric").over(earlier).alias("metric")).where("metric IS NOT NULL")

    both = alerts.unionByName(windows, allowMissingColumns=True).unionByName(before, allowMissingColumns=True)
    so_far = Window.partitionBy("service", "slot").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("metric", F.max("metric").over(so_far)).where("alert IS NOT NULL")
    return found.select(
        "alert.id", "alert.event_time", "service", "alert.status", "alert.latency_ms",
        "metric.metric_id", "metric.window_end", "metric.events", "metric.errors", "metric.mean_latency_ms",
    )
