"""The records that normalization dropped, added to the raw logs where they can be read after all."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtables.operators.rejects import TIME_SOURCES, recover_rejects, rejected_objects
from logtables.plans.layout import Tables, raw_rows, record_ref
from logtables.session import shared_dir
from logtables.sinks.tables import BatchWriter, append_batch

#: Recovered rows are stored under a source of their own for each origin of their time, such as ``recovered-append``.
PREFIX = "recovered-"


def run_recovery(records: DataFrame, tables: Tables, writer: BatchWriter = append_batch) -> dict[str, int]:
    """Append what can be recovered to ``raw_logs`` and keep the rest in ``lost_records``; rows per source or table.

    A rerun replaces the rows of the earlier one.  The topic is read once; the few rejects are checkpointed.
    """
    shared_dir(records.sparkSession)
    objects = rejected_objects(records).checkpoint(eager=True)
    recovered = recover_rejects(objects).withColumn("ref", record_ref())
    written = {}
    for origin in TIME_SOURCES:
        rows = raw_rows(recovered.where(F.col("time_source") == origin))
        written[PREFIX + origin] = writer(rows, tables.raw_logs, PREFIX + origin, 0, rerun=True, day_of="event_time")
    lost = objects.where(F.col("value").isNull()).select(record_ref().alias("ref"), F.col("appended").alias("append_time"), "payload")
    written["lost_records"] = writer(lost, tables.lost_records, "lost", 0, rerun=True)
    return written
