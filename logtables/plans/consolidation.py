"""The clean log table built from the topic and the history, with what has no usable time set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logtables.operators.consolidate import consolidate_logs
from logtables.operators.normalize import (
    combine_live_and_history,
    normalize_documents,
    normalize_logs,
    untimed_documents,
    untimed_rejects,
)
from logtables.plans.layout import Tables, read_sink, record_ref
from logtables.schemas import LOG, LOG_COLUMNS
from logtables.sinks.tables import append_batch

CONSOLIDATED = "consolidated"


def run_consolidation(records: DataFrame, documents: DataFrame, tables: Tables) -> dict[str, int]:
    """Write ``clean_logs`` and ``untimed_rejects`` from all records and documents; rows per table.

    A rerun replaces the rows of the earlier one.  In the table, ``origin`` is the source of an event's first copy.
    """
    combined = combine_live_and_history(normalize_logs(records), normalize_documents(documents))
    clean = consolidate_logs(combined).withColumnRenamed("source", "origin")
    rejects = untimed_rejects(records).select(record_ref().alias("ref"), "reason", "raw_time")
    rejects = rejects.union(untimed_documents(documents).select("doc_id", "reason", "raw_time"))
    return {
        "clean_logs": append_batch(clean, tables.clean_logs, CONSOLIDATED, 0, rerun=True),
        "untimed_rejects": append_batch(rejects, tables.untimed, CONSOLIDATED, 0, rerun=True),
    }


def clean_logs(spark: SparkSession, tables: Tables) -> DataFrame:
    """The events of the ``clean_logs`` table, as ``consolidate_logs`` gives them."""
    table = read_sink(spark, tables.clean_logs)
    if table is None:
        table = spark.createDataFrame([], StructType([*StructType.fromDDL("origin string, ref string, copies bigint").fields, *LOG.fields]))
    return table.select(F.col("origin").alias("source"), "ref", "copies", *LOG_COLUMNS)
