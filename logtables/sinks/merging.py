"""Small files of a batch table merged by day, while a replayed batch still replaces its own rows.

A stream leaves a few small files per micro-batch and day.  A merge writes the rows of many batches to well-sized files,
one folder per day, and then records in a single small file which batch files these replace.  Until that record is
there, readers use the old files; from then on the new ones, so a merge that fails midway changes nothing.  A batch
written again after a merge has new files that no record names: readers take them instead of its merged rows, and the
next merge does it for good.

For a table at ``path``, merged rows lie in ``path_merged`` and the records in ``path_merges``.  Replaced files stay until the
table's owner removes them; :func:`replaced_files` names them.  One merge of a table may run at a time, beside its streams.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtables.sinks.tables import read_or_none

RECORD = "number int, event_date string, folder string, files array<string>"


@dataclass
class _State:
    """What a table consists of just now; files are named relative to the table."""

    number: int = 0
    folders: dict[str, str | None] = field(default_factory=dict)  # by day, the folder of its newest merge; None if no row was left
    replaced: set[str] = field(default_factory=set)
    fresh: list[str] = field(default_factory=list)


def _files(table: DataFrame) -> set[str]:
    return {"source=" + file.rsplit("/source=", 1)[1] for file in table.inputFiles()}


def _batch(file: str) -> tuple[str, int]:
    """Source and batch of a file, from its folders."""
    source, batch_id = (part.partition("=")[2] for part in file.split("/")[:2])
    return source, int(batch_id)


def _day(file: str) -> str:
    return file.split("/")[2].partition("=")[2]


def _state(spark: SparkSession, path: str, table: DataFrame) -> _State:
    state = _State()
    records = read_or_none(spark, f"{path}_merges")
    for record in sorted(records.collect() if records is not None else [], key=lambda r: r["number"]):
        state.number = record["number"]
        state.folders[record["event_date"]] = record["folder"]
        state.replaced.update(record["files"])
    state.fresh = sorted(_files(table) - state.replaced)
    return state


def _in_batches(batches: set[tuple[str, int]]) -> Column:
    """Whether a row belongs to one of a few batches."""
    found = F.lit(False)
    for source in sorted({source for source, _ in batches}):
        found = found | ((F.col("source") == source) & F.col("batch_id").isin([k for s, k in batches if s == source]))
    return found


def _rows(spark: SparkSession, path: str, table: DataFrame, state: _State, fresh: list[str]) -> DataFrame:
    """The merged rows, less those of batches written again, and the rows of ``fresh`` files."""
    parts = []
    if fresh:
        parts.append(spark.read.schema(table.schema).option("basePath", path).parquet(*[f"{path}/{file}" for file in fresh]))
    folders = [f"{path}_merged/{folder}/event_date={day}" for day, folder in state.folders.items() if folder]
    if folders:
        merged = spark.read.schema(table.schema).option("basePath", f"{path}_merged")
        merged = merged.parquet(*folders)
        again = set(map(_batch, state.fresh)) & set(map(_batch, state.replaced))
        parts.append(merged.where(~_in_batches(again)).select(*table.columns) if again else merged.select(*table.columns))
    return reduce(DataFrame.unionByName, parts, table.limit(0))


def read_merged(spark: SparkSession, path: str) -> DataFrame | None:
    """A batch table with every row once, or None when nothing was ever written to it."""
    table = read_or_none(spark, path)
    if table is None or read_or_none(spark, f"{path}_merges") is None:
        return table
    state = _state(spark, path, table)
    return _rows(spark, path, table, state, state.fresh)


def merge_days(spark: SparkSession, path: str) -> int:
    """Merge the files of a table partitioned by ``source``, ``batch_id`` and ``event_date``; returns the days rewritten.

    Each source's newest batch stays as it is, since a stream may be writing it.  Only days with new files, or with
    merged rows of a batch written again, are rewritten.
    """
    table = read_or_none(spark, path)
    if table is None:
        return 0
    state = _state(spark, path, table)
    newest: dict[str, int] = {}
    for source, batch_id in map(_batch, [*state.fresh, *state.replaced]):
        newest[source] = max(batch_id, newest.get(source, 0))
    ready = [file for file in state.fresh if _batch(file)[1] < newest[_batch(file)[0]]]
    again = set(map(_batch, ready)) & set(map(_batch, state.replaced))
    days = {_day(file) for file in ready} | {_day(file) for file in state.replaced if _batch(file) in again}
    if not ready:
        return 0
    folder = f"merge={uuid.uuid4().hex}"
    rows = _rows(spark, path, table, state, ready).where(F.col("event_date").cast("string").isin(sorted(days)))
    rows.hint("rebalance", "event_date").write.partitionBy("event_date").parquet(f"{path}_merged/{folder}")
    merged = read_or_none(spark, f"{path}_merged/{folder}")
    filled = {str(row[0]) for row in merged.select("event_date").distinct().collect()} if merged is not None else set()
    records = [(state.number + 1, day, folder if day in filled else None, [file for file in ready if _day(file) == day]) for day in sorted(days)]
    spark.createDataFrame(records, RECORD).coalesce(1).write.mode("append").parquet(f"{path}_merges")
    return len(days)


def replaced_files(spark: SparkSession, path: str) -> list[str]:
    """The batch files that merges have replaced and that still exist, for the table's owner to remove."""
    table = read_or_none(spark, path)
    if table is None:
        return []
    state = _state(spark, path, table)
    return [f"{path}/{file}" for file in sorted(_files(table) & state.replaced)]
