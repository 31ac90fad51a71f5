"""Delivery checks on topic records: redeliveries, late arrivals and per-partition ingest lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtables.functions.payloads import is_json_object
from logtables.functions.times import parse_event_time, seconds_between
from logtables.operators.normalize import normalize_logs
from logtables.schemas import WIRE

# An event that reaches the topic more than this long after it happened may miss its metrics window.
LATE_AFTER_SECONDS = 300


def redelivered_messages(records: DataFrame) -> DataFrame:
    """Payloads (JSON objects) held by two or more records, byte for byte.

    Names the first copy (earliest append time, then lower partition, then lower offset), the number
    of copies and the latest append time.  Records are grouped by the SHA-256 digest of the payload,
    so the shuffle carries 32 bytes per record instead of the payload.  All three aggregates are
    partial, so a payload with very many copies is reduced in each task before the shuffle.
    """
    first = F.min(F.struct("timestamp", "partition", "offset")).alias("first")
    return (
        records.where(is_json_object(F.col("value").cast("string")))
        .groupBy(F.sha2(F.col("value"), 256).alias("payload_digest"))
        .agg(F.count(F.lit(1)).alias("copies"), first, F.max("timestamp").alias("last_time"))
        .where(F.col("copies") >= 2)
        .select(
            F.col("first.partition").alias("first_partition"),
            F.col("first.offset").alias("first_offset"),
            "copies",
            "last_time",
        )
    )


def late_messages(records: DataFrame, late_after_seconds: float = LATE_AFTER_SECONDS) -> DataFrame:
    """Timed records that reached the topic strictly more than ``late_after_seconds`` after their event."""
    logs = normalize_logs(records.withColumnRenamed("timestamp", "append_time"), carry=("append_time",))
    lag = seconds_between("event_time", "append_time")
    return logs.select(
        "partition",
        "offset",
        "event_time",
        "append_time",
        "service",
        lag.alias("lag_seconds"),
    ).where(F.col("lag_seconds") > F.lit(float(late_after_seconds)))


def ingest_lag(records: DataFrame, late_after_seconds: float = LATE_AFTER_SECONDS) -> DataFrame:
    """Per topic partition: records, timed records, late records and the worst lag in seconds."""
    decoded = F.from_json(F.col("value").cast("string"), WIRE).getField("timestamp")
    timed = records.select(
        "partition", F.col("timestamp").alias("append_time"), parse_event_time(decoded).alias("event_time")
    )
    lag = seconds_between("event_time", "append_time")
    return timed.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("event_time").alias("timed"),
        F.count_if(lag > F.lit(float(late_after_seconds))).alias("late"),
        F.max(lag).alias("max_lag_seconds"),
    )
