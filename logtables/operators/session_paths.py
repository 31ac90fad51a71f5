"""Paths through the services after which sessions often fail.

A session may hold a large share of all rows, so its events are split into slices of time, as for ``session_activity``.
Each slice keeps only the steps that decide which paths it contains: the first and the last step at a service between
two first visits to others.  Their number depends on how many services a session meets, not on how long it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtables.operators.metrics import is_error
from logtables.operators.sessions import carry_from_earlier_slices
from logtables.session import shared_dir


def session_steps(logs: DataFrame, slices: int | None = None) -> DataFrame:
    """One row per session with at least two steps: ``session_id``, ``steps`` (services in order) and ``failed``.

    The steps end at the first failed request; equal services in a row are one step.  ``steps`` leaves out repeated
    visits that no path of up to three services needs.  Slicing runs when this is called.
    """
    shared_dir(logs.sparkSession)
    events = logs.where(F.col("session_id").isNotNull()).select(
        "session_id", "event_time", "id", "service", F.coalesce(is_error(), F.lit(False)).alias("fails")
    )
    keys = ("session_id", "event_time", "id")
    ranged = events.repartitionByRange(slices, *keys) if slices else events.repartitionByRange(*keys)
    place = F.struct("event_time", "id", "service")
    sliced = ranged.select("session_id", F.spark_partition_id().alias("slice"), place.alias("place"), "fails").checkpoint(eager=True)

    before = Window.partitionBy("session_id", "slice").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    failing = carry_from_earlier_slices(sliced.withColumn("failed_here", F.max("fails").over(before)), "fails", F.max, "failed_earlier")
    over = F.coalesce("failed_here", F.lit(False)) | F.coalesce("failed_earlier", F.lit(False))
    visit = F.when(~F.col("fails") & F.col("place.service").isNotNull(), F.col("place"))
    visits = failing.where(~over).select("session_id", "slice", "place", "fails", visit.alias("visit"))

    last = carry_from_earlier_slices(visits.withColumn("last_here", F.max("visit").over(before)), "visit", F.max, "last_earlier")
    previous = F.coalesce("last_here", "last_earlier")["service"]
    steps = last.where(F.col("fails") | (F.col("visit").isNotNull() & ~previous.eqNullSafe(F.col("visit.service"))))

    met = F.size(F.collect_set("visit.service").over(before)).alias("met")
    needed = steps.select("session_id", "slice", "visit", "fails", met).groupBy("session_id", "slice", F.col("visit.service"), "met")
    ends = needed.agg(F.min("visit").alias("first"), F.max("visit").alias("last"), F.max("fails").alias("fails"))
    visited = F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.array_compact(F.array("first", "last"))))))
    sessions = ends.groupBy("session_id").agg(visited["service"].alias("steps"), F.max("fails").alias("failed"))
    return sessions.where(F.size("steps") >= 2)


def failure_paths(logs: DataFrame, min_share: float = 0.02, slices: int | None = None) -> DataFrame:
    """Each path of two or three services that at least ``min_share`` of the sessions took, and how many of these failed.

    A session takes a path if it visits its services in this order, with any others between.  Sessions with fewer than
    two steps don't count.  Only services that enough sessions visit are combined; their number is at most the services
    that a session visits on average, divided by ``min_share``.  Sessions and services are counted when this is called.
    """
    sessions = session_steps(logs, slices).checkpoint(eager=True)
    enough = F.col("sessions") >= min_share * sessions.count()
    visited = sessions.select(F.explode(F.array_distinct("steps")).alias("service")).groupBy("service")
    common = [row["service"] for row in visited.agg(F.count(F.lit(1)).alias("sessions")).where(enough).collect()]

    def after(steps: str, service: str):
        """The steps behind the first visit to ``service``."""
        return F.slice(steps, F.array_position(steps, F.col(service)).cast("int") + 1, F.size(steps))

    paths = sessions.select("failed", F.filter("steps", lambda service: service.isin(common)).alias("steps"))
    paths = paths.select("failed", "steps", F.explode(F.array_distinct("steps")).alias("first"))
    paths = paths.select("failed", "first", after("steps", "first").alias("steps"))
    paths = paths.select("failed", "first", "steps", F.explode(F.array_distinct("steps")).alias("second"))
    paths = paths.select("failed", "first", "second", F.array_distinct(after("steps", "second")).alias("steps"))
    ends = F.concat(F.array(F.lit(None).cast("string")), "steps")  # null: the path of two
    counted = (
        paths.select("failed", "first", "second", F.explode(ends).alias("third"))
        .groupBy("first", "second", "third")
        .agg(F.count(F.lit(1)).alias("sessions"), F.count_if("failed").alias("failed"))
    )
    return counted.where(enough).withColumn("failure_rate", F.col("failed") / F.col("sessions"))
