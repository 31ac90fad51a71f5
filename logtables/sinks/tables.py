"""Replay-safe table writes.

A table written by :func:`append_batch` is partitioned by ``source`` and ``batch_id``, and on request by day
within a batch.  Writing a batch replaces exactly that batch's partitions (dynamic partition overwrite), so a
micro-batch replayed after a crash, or a backfill run again, leaves one copy of its rows.  An empty batch
creates no partition and no files.  A rerun may have fewer rows than before: partitions that it no longer fills
are overwritten with a file without rows.

Jobs take any :class:`BatchWriter`; :func:`append_batch` is the one for tables in folders, and
:class:`logtables.sinks.database.DatabaseWriter` the one for a database.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Sequence
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logtables.functions.names import snake_case_columns
from logtables.functions.times import utc_date
from logtables.operators.conform import conform_to_table, stamp_created_at

log = logging.getLogger(__name__)

BATCH_COLUMNS = ("source", "batch_id")


class BatchWriter(Protocol):
    """Writes a batch to the table that ``path`` names and returns its rows; a batch written again replaces itself."""

    def __call__(
        self,
        batch: DataFrame,
        path: str,
        source: str,
        batch_id: int,
        *,
        created_at: bool = False,
        limits: Sequence[tuple[str, int | None]] | None = None,
        rejects_path: str | None = None,
        rerun: bool = False,
        day_of: str | None = None,
    ) -> int: ...


def stored_rows(batch: DataFrame, source: str, batch_id: int, created_at: bool = False) -> DataFrame:
    """``batch`` as tables hold it: snake_case names (``windowStart`` becomes ``window_start``), its source and batch
    in front and, with ``created_at``, the time of writing."""
    if not re.fullmatch(r"[\w.-]+", source, re.ASCII):
        raise ValueError(f"a source is named with letters, digits, '_', '.' and '-', not {source!r}")
    batch = snake_case_columns(batch)
    if created_at:
        batch = stamp_created_at(batch)
    return batch.select(F.lit(source).alias("source"), F.lit(batch_id).cast("bigint").alias("batch_id"), *batch.columns)


def append_batch(
    batch: DataFrame,
    path: str,
    source: str,
    batch_id: int,
    *,
    file_format: str = "parquet",
    created_at: bool = False,
    limits: Sequence[tuple[str, int | None]] | None = None,
    rejects_path: str | None = None,
    rerun: bool = False,
    day_of: str | None = None,
) -> int:
    """Write ``batch`` as batch ``batch_id`` of ``source`` and return the rows written.

    With ``limits`` (a table of bounded column widths), rows that break a limit go to ``rejects_path`` instead,
    written the same replay-safe way.  ``rerun`` says that the batch may have been written before from other input.
    ``day_of`` names a time column; the table is then partitioned by its UTC date, ``event_date``, too.  A failed
    write raises.
    """
    if limits is not None:
        batch, rejects = conform_to_table(batch, limits)
        if rejects_path is not None:
            append_batch(rejects, rejects_path, source, batch_id, file_format=file_format, rerun=rerun)
    tagged = stored_rows(batch, source, batch_id, created_at)
    partitions, day = list(BATCH_COLUMNS), F.lit("")
    if day_of:
        tagged = tagged.withColumn("event_date", utc_date(day_of))
        partitions, day = [*partitions, "event_date"], F.col("event_date").cast("string")
    held = _held_days(tagged.sparkSession, path, file_format, source, batch_id, day) if rerun else set()
    observation = Observation(f"written-{uuid.uuid4().hex}")
    counted = tagged.observe(observation, F.count(F.lit(1)).alias("rows"), F.collect_set(day).alias("days"))
    counted.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).format(file_format).save(path)
    written = observation.get
    for left in held.difference(written.get("days") or []):
        folder = f"{path}/source={source}/batch_id={batch_id}" + (f"/event_date={left}" if day_of else "")
        tagged.drop(*partitions).limit(0).write.mode("overwrite").format(file_format).save(folder)
    rows = int(written.get("rows", 0))
    log.info("wrote %d rows to %s (source %s, batch %d)", rows, path, source, batch_id)
    return rows


def read_or_none(spark: SparkSession, path: str, file_format: str = "parquet") -> DataFrame | None:
    """A table, or None when nothing was ever written to it.  A table that can't be read raises."""
    try:
        return spark.read.format(file_format).load(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def _held_days(spark: SparkSession, path: str, file_format: str, source: str, batch_id: int, day: Column) -> set[str]:
    """The values of ``day`` among the rows that the table holds of a batch."""
    table = read_or_none(spark, path, file_format)
    if table is None:
        return set()
    own = table.where((F.col("source") == F.lit(source)) & (F.col("batch_id") == F.lit(batch_id)))
    return {row[0] for row in own.select(day).distinct().collect()}


def partition_logs_by_date(
    logs: DataFrame,
    path: str,
    *,
    by_time_range: bool = False,
    max_records_per_file: int | None = None,
    overwrite: bool = False,
) -> None:
    """Write ``logs`` unchanged as a Parquet table partitioned by ``event_date`` (UTC).

    Stored logs arrive mostly in time order, so each input split holds one or a few dates and is
    written as read, with no shuffle; a split that holds rows of several dates writes one file per
    date.  ``by_time_range`` first range-partitions on ``event_time`` (a sampled, balanced shuffle of
    the whole table) for input in no useful order.  ``max_records_per_file`` caps file size.  An
    existing table at ``path`` is an error unless ``overwrite`` replaces it.
    """
    dated = logs.withColumn("event_date", utc_date("event_time"))
    if by_time_range:
        dated = dated.repartitionByRange("event_time")
    writer = dated.write.mode("overwrite" if overwrite else "errorifexists").partitionBy("event_date")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    writer.parquet(path)
