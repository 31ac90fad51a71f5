"""Streams that remember a few rows from one micro-batch to the next.

What a micro-batch leaves open is written as a table of its own, one partition per batch, and the next one reads just that
partition.  A replayed batch so starts from the same rows as before, a restart goes on where the stream stopped, and
what is remembered can be read like any table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtables.sinks.tables import BATCH_COLUMNS, BatchWriter, append_batch, read_or_none
from logtables.streaming.writers import start_stream

#: From a micro-batch and the rows carried into it (None before the first) to the rows to append and those to carry on.
Step = Callable[[DataFrame, DataFrame | None], tuple[DataFrame, DataFrame]]


def latest_time(batch: DataFrame, column: str, carried: DataFrame | None) -> Column:
    """The latest time of a micro-batch or, from the ``latest`` column of the carried rows, of those before it."""
    times = [batch.agg(F.max(F.unix_micros(column))).first()[0]]
    if carried is not None:
        times.append(carried.agg(F.max(F.unix_micros("latest"))).first()[0])
    return F.timestamp_micros(F.lit(max((t for t in times if t is not None), default=None)).cast("bigint"))


def start_carrying_stream(
    records: DataFrame,
    step: Step,
    table_path: str,
    carried_path: str,
    checkpoint: str,
    source: str,
    *,
    trigger: str | None = "available-now",
    writer: BatchWriter = append_batch,
    shuffle_partitions: int | None = None,
) -> StreamingQuery:
    """Append what ``step`` returns for each micro-batch of ``records`` to ``table_path``.

    ``records`` should hold only the columns that ``step`` uses: a micro-batch is kept while its two results are written.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        table = read_or_none(batch.sparkSession, carried_path)
        if table is not None:
            table = table.where((F.col("source") == F.lit(source)) & (F.col("batch_id") == F.lit(batch_id - 1))).drop(*BATCH_COLUMNS)
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            found, carried = step(batch, table)
            writer(found, table_path, source, batch_id)
            append_batch(carried, carried_path, source, batch_id)
        finally:
            batch.unpersist()

    return start_stream(records, checkpoint, write, trigger=trigger, shuffle_partitions=shuffle_partitions)
