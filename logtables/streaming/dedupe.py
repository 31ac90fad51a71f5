"""Redelivered topic records dropped, from a batch or from a stream.

A producer retry delivers the same payload again at a later offset, seconds after the first copy.  Payloads
are compared by their SHA-256 digest, which stays small however large the payload.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtables.functions.times import floor_time, utc_hours
from logtables.sinks.tables import append_batch, read_or_none
from logtables.streaming.writers import start_stream

WITHIN_SECONDS = 600


def drop_redeliveries(records: DataFrame, within_seconds: int = WITHIN_SECONDS) -> DataFrame:
    """A batch of topic records without those that repeat a payload appended at most ``within_seconds`` earlier.

    Records with no payload are never copies of each other.  Copies are summed per payload and slot of
    ``within_seconds`` first: of a slot only the first append can stay, so a payload sent very often costs a row a slot.
    """
    filled = records.where("value is not null").select(F.sha2("value", 256).alias("digest"), "timestamp", "partition", "offset")
    slots = filled.groupBy("digest", floor_time("timestamp", within_seconds).alias("slot")).agg(
        F.min(F.struct("timestamp", "partition", "offset")).alias("first"), F.max("timestamp").alias("last")
    )
    before = F.lag("last").over(Window.partitionBy("digest").orderBy("slot"))
    apart = F.unix_micros("first.timestamp") - F.unix_micros("before") > F.lit(within_seconds * 1_000_000)
    firsts = slots.withColumn("before", before).where(F.col("before").isNull() | apart).select("first.partition", "first.offset")
    kept = records.where("value is not null").join(firsts, ["partition", "offset"], "left_semi")
    return kept.select(*records.columns).union(records.where("value is null"))


def start_deduplicated_stream(
    records: DataFrame,
    table_path: str,
    digests_path: str,
    checkpoint: str,
    source: str,
    prepare: Callable[[DataFrame], DataFrame],
    *,
    within_seconds: int = WITHIN_SECONDS,
    trigger: str | None = "available-now",
    shuffle_partitions: int | None = None,
) -> StreamingQuery:
    """Append ``prepare(records)`` to ``table_path`` without redelivered payloads.

    A payload is dropped if it was appended at most ``within_seconds`` before, in the same micro-batch or, counting
    what other micro-batches kept, within that time of either side.  There is no watermark, so a record is never
    dropped for being late.  The digests kept lie under ``digests_path``, a folder per micro-batch and hour, of which
    a micro-batch reads the hours within its reach: a replayed batch compares itself with the others only and
    replaces its own rows.
    """
    span = F.expr(f"interval {within_seconds} seconds")

    def write(batch: DataFrame, batch_id: int) -> None:
        kept = drop_redeliveries(batch, within_seconds).withColumn("digest", F.sha2("value", 256))
        seen = read_or_none(batch.sparkSession, digests_path)
        if seen is not None:
            low, high = batch.select(utc_hours(F.min("timestamp") - span), utc_hours(F.max("timestamp") + span)).first()
            others = seen.where(F.col("hour").between(low, high) & ((F.col("source") != source) | (F.col("batch_id") != batch_id)))
            others = others.select(F.col("digest").alias("seen_digest"), F.col("appended").alias("seen_at"))
            is_copy = (F.col("digest") == F.col("seen_digest")) & F.col("timestamp").between(F.col("seen_at") - span, F.col("seen_at") + span)
            kept = kept.join(others, is_copy, "left_anti")
        append_batch(prepare(kept.drop("digest")), table_path, source, batch_id)
        digests = kept.where("digest is not null").select("digest", F.col("timestamp").alias("appended"), utc_hours(F.col("timestamp")).alias("hour"))
        digests.write.mode("overwrite").partitionBy("hour").parquet(f"{digests_path}/source={source}/batch_id={batch_id}")

    return start_stream(records, checkpoint, write, trigger=trigger, shuffle_partitions=shuffle_partitions)
