"""Streams into replay-safe tables.

Every micro-batch goes through a :class:`logtables.sinks.tables.BatchWriter` with the micro-batch id,
so a batch replayed after a restart replaces its own rows, an empty batch writes nothing, and a
failed write fails the query rather than being skipped.  Offsets and window state live in the
query's checkpoint, one per sink and source.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logtables.sinks.tables import BatchWriter, append_batch

log = logging.getLogger(__name__)


def trigger_options(trigger: str | None) -> dict:
    """``"available-now"`` drains what is there and stops; ``"once"`` runs one batch; any other text
    is a processing-time interval such as ``"30 seconds"``."""
    if trigger in (None, "available-now"):
        return {"availableNow": True}
    if trigger == "once":
        return {"once": True}
    return {"processingTime": trigger}


def start_stream(
    df: DataFrame,
    checkpoint: str,
    write_batch: Callable[[DataFrame, int], None],
    *,
    name: str | None = None,
    trigger: str | None = "available-now",
    output_mode: str = "append",
    shuffle_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that hands each micro-batch and its id to ``write_batch``.

    ``write_batch`` must be replay-safe for a batch id; an exception fails the query.
    ``shuffle_partitions`` fixes the query's shuffle and state-store partitions on its first start
    (a restart keeps the checkpoint's number); the session setting is changed only while starting.
    """
    writer = (
        df.writeStream.foreachBatch(write_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(trigger))
    )
    if name:
        writer = writer.queryName(name)
    if not shuffle_partitions:
        return writer.start()
    conf = df.sparkSession.conf
    previous = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))
    try:
        return writer.start()
    finally:
        conf.set("spark.sql.shuffle.partitions", previous)


def start_table_stream(
    df: DataFrame,
    table_path: str,
    checkpoint: str,
    source: str,
    *,
    name: str | None = None,
    trigger: str | None = "available-now",
    output_mode: str = "append",
    created_at: bool = False,
    limits: Sequence[tuple[str, int | None]] | None = None,
    rejects_path: str | None = None,
    on_batch: Callable[[int, int], None] | None = None,
    writer: BatchWriter = append_batch,
    shuffle_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that appends each micro-batch of ``df`` to ``table_path``.

    ``on_batch(batch_id, rows)`` is called after each write, for reporting.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = writer(
            batch,
            table_path,
            source,
            batch_id,
            created_at=created_at,
            limits=limits,
            rejects_path=rejects_path,
        )
        log.info("%s batch %d: %d rows", name or table_path, batch_id, rows)
        if on_batch is not None:
            on_batch(batch_id, rows)

    return start_stream(
        df,
        checkpoint,
        write,
        name=name,
        trigger=trigger,
        output_mode=output_mode,
        shuffle_partitions=shuffle_partitions,
    )
