"""Outages told from stored logs: incidents made of alerts, and services that fell silent.

Both look for gaps in time per service.  Rows are first summed into slots as long as the gap: rows of one
slot are always closer than that, so every gap lies between two slots.  What is put in order per service
is one row per slot, bounded by the time span however hot the service.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtables.functions.times import floor_time
from logtables.operators.alerts import alert_condition
from logtables.operators.catalog import catalog_entries
from logtables.operators.joins import join_small, semi_join_small
from logtables.schemas import LATENCY_THRESHOLD_MS

GAP_SECONDS = 600


def _slots(logs: DataFrame, gap_seconds: int) -> DataFrame:
    """The first and last event time of each service and slot."""
    return logs.groupBy("service", floor_time("event_time", gap_seconds).alias("slot")).agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last")
    )


def _is_longer(start: Column, end: Column, gap_seconds: int) -> Column:
    return F.unix_micros(end) - F.unix_micros(start) > F.lit(gap_seconds * 1_000_000)


def incidents(
    logs: DataFrame, catalog: DataFrame, threshold_ms: int = LATENCY_THRESHOLD_MS, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Each service's alerts merged into incidents, with their extent, the users and hosts hit and the owning team.

    An alert at most ``gap_seconds`` after its service's previous one continues the incident.  A null service
    is one of its own; the team is that of the catalog service of exactly the same name.
    """
    alerts = logs.where(alert_condition(threshold_ms)).select("service", "event_time", "user_id", "host")
    in_time = Window.partitionBy("service").orderBy("slot")
    before = F.lag("last").over(in_time)
    slots = _slots(alerts, gap_seconds).withColumn(
        "opened", F.when(before.isNull() | _is_longer(before, F.col("first"), gap_seconds), F.col("first"))
    )
    slots = slots.select(F.col("service").alias("_service"), "slot", F.max("opened").over(in_time).alias("start_time"))
    placed = alerts.withColumn("_slot", floor_time("event_time", gap_seconds)).join(
        slots, F.col("service").eqNullSafe(F.col("_service")) & (F.col("_slot") == F.col("slot"))
    )
    found = placed.groupBy("service", "start_time").agg(
        F.max("event_time").alias("end_time"),
        F.count(F.lit(1)).alias("alerts"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("host").alias("hosts"),
    )
    return join_small(found, catalog_entries(catalog).select("service", "team"), "service", "left")


def silent_periods(logs: DataFrame, catalog: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Stretches longer than ``gap_seconds`` in which a catalog service logged nothing.

    They are looked for between the first and the last event of all logs, whatever their service.  ``ongoing``
    stretches last until that end.  A service that never logged is silent throughout.
    """
    services = catalog_entries(catalog).select("service", "team")
    span = logs.agg(F.struct(F.min("event_time").alias("start"), F.max("event_time").alias("end"))).scalar()
    ends = services.select(
        "service", span["end"].alias("first"), F.lit(None).cast("timestamp").alias("last"), F.lit(True).alias("ongoing")
    )
    slots = _slots(semi_join_small(logs.select("service", "event_time"), services, "service"), gap_seconds)
    in_time = Window.partitionBy("service").orderBy("ongoing", "first")
    stretches = slots.select("service", "first", "last", F.lit(False).alias("ongoing")).unionByName(ends).select(
        "service",
        F.coalesce(F.lag("last").over(in_time), span["start"]).alias("silent_from"),
        F.col("first").alias("silent_to"),
        "ongoing",
    )
    silent = stretches.where(_is_longer(F.col("silent_from"), F.col("silent_to"), gap_seconds))
    return join_small(silent, services, "service")
