"""Alarms for services that stop sending logs, raised while the silence lasts.

Silence is judged by append time, so it needs no usable event time: a service is silent once the topic goes on for more
than the allowed time after the service's last record.  As records of a service share a partition of the topic, they
come in order; a partition that lags behind the others by more than the allowed time can raise a false alarm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtables.functions.times import floor_time
from logtables.operators.catalog import catalog_entries
from logtables.operators.joins import join_small
from logtables.operators.normalize import parse_json_logs
from logtables.streaming.carried import Step, latest_time

SILENCE_SECONDS = 600


def sightings(records: DataFrame) -> DataFrame:
    """When each topic record was appended, and for which service (null if it names none)."""
    return parse_json_logs(records.withColumnRenamed("timestamp", "seen"), keys=("seen",)).select("service", "seen")


def silence_alarms(catalog: DataFrame, silence_seconds: int = SILENCE_SECONDS) -> Step:
    """The step that turns sightings into alarms: ``service, last_seen, alarm_time, team``, one per silence.

    Carried on are the last sighting of each catalog service and ``latest``, the last of all.  A service that was never
    seen raises no alarm.  Records are summed per service and slot of ``silence_seconds``, in which no silence fits,
    so a busy service costs a row per slot and task.
    """
    services = catalog_entries(catalog).select("service", "team")

    def step(seen: DataFrame, carried: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        now = latest_time(seen, "seen", carried)
        slots = seen.groupBy("service", floor_time("seen", silence_seconds).alias("slot")).agg(F.min("seen").alias("first"), F.max("seen").alias("last"))
        rows = slots.select("service", "first", "last", F.lit(None).cast("timestamp").alias("latest"))
        if carried is not None:
            rows = rows.unionByName(carried.select("service", F.col("last_seen").alias("first"), F.col("last_seen").alias("last"), "latest"))
        rows = join_small(rows, services, "service")
        in_time = Window.partitionBy("service").orderBy("first", "last")
        limit = F.timestamp_micros(F.unix_micros("last") + F.lit(silence_seconds * 1_000_000))
        rows = rows.withColumn("limit", limit).withColumn("until", F.coalesce(F.lead("first").over(in_time), now))
        told = F.coalesce(F.col("latest") > F.col("limit"), F.lit(False))  # an earlier batch raised it
        alarms = rows.where((F.col("until") > F.col("limit")) & ~told)
        last = rows.groupBy("service").agg(F.max("last").alias("last_seen")).withColumn("latest", now)
        return alarms.select("service", F.col("last").alias("last_seen"), F.col("limit").alias("alarm_time"), "team"), last

    return step
