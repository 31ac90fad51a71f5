"""Which records the metrics stream drops as too late.

Spark advances the watermark after each micro-batch to the latest event time seen so far minus the
allowed delay, and the next batch drops every row whose window has already ended at that
watermark.  Given the micro-batches a stream was fed (the ``batch_id`` the raw-log table keeps),
the same rule names the dropped records exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtables.functions.times import floor_time
from logtables.operators.joins import join_small

MICROS = 1_000_000


def batch_watermarks(batches: DataFrame, delay_seconds: int = 300) -> DataFrame:
    """The watermark each micro-batch ran under: null for the first batch."""
    latest = batches.groupBy("batch_id").agg(F.max("event_time").alias("latest"))
    earlier = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.max("latest").over(earlier)
    return latest.select(
        "batch_id", F.timestamp_micros(F.unix_micros(seen) - F.lit(delay_seconds * MICROS)).alias("watermark")
    )


def late_drops(batches: DataFrame, window_seconds: int = 60, delay_seconds: int = 300) -> DataFrame:
    """Rows of ``batches`` (with ``batch_id`` and ``event_time``) whose window had closed when their
    batch ran, with that window and watermark."""
    marks = batch_watermarks(batches, delay_seconds)
    start = floor_time("event_time", window_seconds)
    end = F.timestamp_micros(F.unix_micros(start) + F.lit(window_seconds * MICROS))
    return (
        join_small(batches, marks, "batch_id", "inner")
        .withColumn("window_start", start)
        .where(end <= F.col("watermark"))
    )
