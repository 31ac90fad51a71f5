"""User sessions from stored logs: a session of a ``session_id`` ends when no event follows within
the gap.

Finding session starts needs each event's predecessor under the same id, which a plain window
partitioned by id would gather into one task per id.  Instead the events are range-partitioned on
(id, time): Spark samples the keys, so an id holding a third of all rows is split into several
contiguous slices of time.  Predecessors are found inside each (id, slice), and the first event of a
slice looks back through a small per-slice summary.  The final per-session aggregate is partial
before its shuffle.

The sliced events feed several branches, and each execution of a range exchange samples its own
bounds, so the slicing is materialized once with a reliable checkpoint (in the session's shared
checkpoint folder): every branch then sees the same slices, also after an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtables.operators.metrics import is_error
from logtables.session import shared_dir

MICROS = 1_000_000


def carry_from_earlier_slices(rows: DataFrame, value: str, reduce, carried: str) -> DataFrame:
    """Attach, per (session_id, slice), ``reduce`` of ``value`` over the same id's earlier slices."""
    per_slice = rows.groupBy("session_id", "slice").agg(reduce(value).alias("in_slice"))
    earlier = Window.partitionBy("session_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_slice.select("session_id", "slice", reduce("in_slice").over(earlier).alias(carried))
    return rows.join(carry, ["session_id", "slice"], "left")


def session_activity(logs: DataFrame, gap_seconds: int = 1800, slices: int | None = None) -> DataFrame:
    """One row per session: its id, first and last event time, requests and failed requests.

    A session continues while consecutive events of one ``session_id`` are at most ``gap_seconds``
    apart.  Rows without a session id are left out.  ``slices`` sets the range partitions (by
    default the shuffle partition count).  Slicing runs when this is called and needs a checkpoint
    folder (``spark.checkpoint.dir``).
    """
    shared_dir(logs.sparkSession)
    events = logs.where(F.col("session_id").isNotNull()).select("session_id", "event_time", "status")
    ranged = (
        events.repartitionByRange(slices, "session_id", "event_time")
        if slices
        else events.repartitionByRange("session_id", "event_time")
    )
    ranged = ranged.withColumn("slice", F.spark_partition_id()).checkpoint(eager=True)
    in_slice = Window.partitionBy("session_id", "slice").orderBy("event_time")
    with_prev = carry_from_earlier_slices(
        ranged.withColumn("prev_in_slice", F.lag("event_time").over(in_slice)), "event_time", F.max, "prev_slice_last"
    )
    previous = F.coalesce("prev_in_slice", "prev_slice_last")
    gap = F.unix_micros("event_time") - F.unix_micros(previous)
    starts = with_prev.withColumn(
        "start_time", F.when(previous.isNull() | (gap > F.lit(gap_seconds * MICROS)), F.col("event_time"))
    )
    running = in_slice.rowsBetween(Window.unboundedPreceding, 0)
    marked = carry_from_earlier_slices(
        starts.withColumn("last_start_in_slice", F.max("start_time").over(running)),
        "start_time",
        F.max,
        "last_start_before",
    )
    session_start = F.coalesce("last_start_in_slice", "last_start_before")
    return (
        marked.groupBy("session_id", session_start.alias("session_start"))
        .agg(
            F.max("event_time").alias("session_end"),
            F.count(F.lit(1)).alias("requests"),
            F.count_if(is_error()).alias("errors"),
        )
        .select("session_id", "session_start", "session_end", "requests", "errors")
    )
