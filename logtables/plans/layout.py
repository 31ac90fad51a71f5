"""Where the jobs keep their tables, and how rows of each source are identified in them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtables.schemas import LOG_COLUMNS
from logtables.sinks.merging import read_merged

SINKS = ("raw_logs", "service_metrics", "alerts")


@dataclass(frozen=True)
class Tables:
    """The three shared sink tables, the untimed and the lost records, and the clean log table under one folder."""

    root: str

    @property
    def raw_logs(self) -> str:
        return f"{self.root}/raw_logs"

    @property
    def service_metrics(self) -> str:
        return f"{self.root}/service_metrics"

    @property
    def alerts(self) -> str:
        return f"{self.root}/alerts"

    @property
    def untimed(self) -> str:
        return f"{self.root}/untimed_rejects"

    @property
    def lost_records(self) -> str:
        return f"{self.root}/lost_records"

    @property
    def clean_logs(self) -> str:
        return f"{self.root}/clean_logs"

    def path(self, sink: str) -> str:
        return getattr(self, sink)


def record_ref() -> Column:
    """Identity of a topic record in the shared tables: ``partition:offset``."""
    return F.concat_ws(":", F.col("partition").cast("string"), F.col("offset").cast("string"))


def raw_rows(logs: DataFrame) -> DataFrame:
    """Normalized logs as stored in ``raw_logs``: ``ref`` then the twelve log columns."""
    return logs.select("ref", *LOG_COLUMNS)


def read_sink(spark: SparkSession, path: str) -> DataFrame | None:
    """A sink table, or None when nothing was ever written to it.  A table that can't be read raises."""
    return read_merged(spark, path)


def written_rows(spark: SparkSession, tables: Tables, by: tuple[str, ...] = ("source",)) -> DataFrame:
    """Rows held per sink (and per ``by`` columns), read back from the tables themselves."""
    parts = []
    for sink in SINKS:
        table = read_sink(spark, tables.path(sink))
        if table is not None:
            parts.append(table.groupBy(*by).agg(F.count(F.lit(1)).alias("rows")).withColumn("sink", F.lit(sink)))
    if not parts:
        schema = ", ".join(f"{c} string" for c in by)
        return spark.createDataFrame([], f"{schema}, sink string, rows bigint")
    combined = parts[0]
    for part in parts[1:]:
        combined = combined.unionByName(part)
    return combined.select(*by, "sink", "rows")
