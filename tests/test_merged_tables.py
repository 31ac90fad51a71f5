"""Merging a batch table's files by day, jobs that write elsewhere, and reading a table in key ranges."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from logtables.plans.live import start_live, write_raw_batch
from logtables.sinks import merging
from logtables.sinks.database import DatabaseWriter
from logtables.sinks.tables import append_batch, stored_rows
from logtables.sources.tables import key_ranges
from tests.plans import plan_text

ROW = "n int, event_time timestamp"


def batch(spark, numbers, days=(1, 2)):
    return spark.createDataFrame([(n, dt.datetime(2026, 3, day, 12)) for n in numbers for day in days], ROW)


def write(spark, path, batch_id, numbers, days=(1, 2)):
    append_batch(batch(spark, numbers, days), path, "live", batch_id, day_of="event_time")


def held(spark, path):
    return sorted((r["batch_id"], r["n"], r["event_date"].day) for r in merging.read_merged(spark, path).collect())


@pytest.fixture
def table(spark, tmp_path):
    """Four batches with two rows each on two days."""
    path = str(tmp_path / "raw")
    for k in range(4):
        write(spark, path, k, [10 * k, 10 * k + 1])
    return path


def test_merging_changes_no_row_and_is_done_once(spark, table):
    before = held(spark, table)
    assert merging.merge_days(spark, table) == 2
    assert held(spark, table) == before
    assert merging.merge_days(spark, table) == 0
    replaced = merging.replaced_files(spark, table)
    assert {file.split("/batch_id=")[1][0] for file in replaced} == {"0", "1", "2"}  # the newest batch may still be written


@pytest.mark.parametrize("again", [0, 2, 3])
def test_a_batch_replayed_after_a_merge_replaces_its_own_rows(spark, table, again):
    merging.merge_days(spark, table)
    write(spark, table, again, [7], days=(2, 3))  # it even moved to another day
    expected = sorted([(k, 10 * k + n, day) for k in range(4) if k != again for n in (0, 1) for day in (1, 2)] + [(again, 7, 2), (again, 7, 3)])
    if again == 3:  # not merged, so its first day is still its own partition
        expected = sorted([*expected, (3, 30, 1), (3, 31, 1)])
    assert held(spark, table) == expected
    write(spark, table, 4, [])
    write(spark, table, 5, [50])
    merging.merge_days(spark, table)
    assert held(spark, table) == sorted([*expected, (5, 50, 1), (5, 50, 2)])


def test_a_merge_that_fails_midway_loses_and_repeats_no_row(spark, table, monkeypatch):
    before = held(spark, table)
    monkeypatch.setattr(merging, "RECORD", "no schema at all")
    with pytest.raises(Exception):
        merging.merge_days(spark, table)
    assert held(spark, table) == before
    monkeypatch.undo()
    assert merging.merge_days(spark, table) == 2
    assert held(spark, table) == before


def test_a_read_of_one_day_touches_that_day_only(spark, table):
    merging.merge_days(spark, table)
    plan = plan_text(merging.read_merged(spark, table).where(F.col("event_date") == F.lit("2026-03-01").cast("date")))
    scans = [line for line in plan.splitlines() if "PartitionFilters" in line]
    assert len(scans) == 2 and all("PartitionFilters: [isnotnull(event_date" in scan for scan in scans)


def test_an_emptied_day_of_a_rerun_keeps_no_row_and_no_mark(spark, tmp_path):
    path = str(tmp_path / "t")
    for days in ((1, 2), (2,), ()):
        append_batch(batch(spark, [1], days), path, "history", 0, day_of="event_time", rerun=True)
        assert sorted(r["event_date"].day for r in spark.read.parquet(path).collect()) == list(days)
    rejects = str(tmp_path / "rejects")  # a table without any time column
    for rows in (3, 0):
        append_batch(spark.range(rows), rejects, "history", 0, rerun=True)
        assert spark.read.parquet(rejects).count() == rows


class RecordingWriter:
    """Keeps the rows of each table and batch, as a database would."""

    def __init__(self):
        self.rows, self.writes = {}, 0

    def __call__(self, batch, path, source, batch_id, *, created_at=False, **_):
        self.writes += 1
        self.rows[path.rpartition("/")[2], source, batch_id] = stored_rows(batch, source, batch_id, created_at).collect()
        return len(self.rows[path.rpartition("/")[2], source, batch_id])

    def counts(self):
        return {key: len(rows) for key, rows in self.rows.items() if rows}


class RecordingConnection:
    """A connection that keeps the statements it is given; the one holding ``fails_at`` fails."""

    def __init__(self, fails_at=None):
        self.said, self.fails_at = [], fails_at

    def cursor(self):
        return self

    def execute(self, statement):
        if self.fails_at and self.fails_at in statement:
            raise RuntimeError("made-up failure of the database")
        self.said.append(statement.split(" (")[0])

    def fetchone(self):
        return (3,)

    def commit(self):
        self.said.append("commit")

    def rollback(self):
        self.said.append("rollback")

    def close(self):
        self.said.append("close")


class StagedElsewhere(DatabaseWriter):
    """Keeps what executors would send to the staging table."""

    def stage(self, rows, table):
        self.staged = (table, rows.columns, rows.count())


def test_a_database_batch_is_replaced_in_one_transaction(spark):
    connection = RecordingConnection()
    writer = StagedElsewhere("jdbc:none", lambda: connection)
    assert writer(spark.range(3).withColumnRenamed("id", "rowId"), "tables/raw_logs", "live", 7) == 3
    assert writer.staged == ("raw_logs_live_7_staged", ["source", "batch_id", "row_id"], 3)
    assert connection.said == [
        "CREATE TABLE IF NOT EXISTS raw_logs AS SELECT source, batch_id, row_id FROM raw_logs_live_7_staged WHERE 1 = 0",
        "DELETE FROM raw_logs WHERE source = 'live' AND batch_id = 7",
        "INSERT INTO raw_logs",
        "SELECT count(*) FROM raw_logs_live_7_staged",
        "DROP TABLE raw_logs_live_7_staged",
        "commit",
        "close",
    ]
    broken = RecordingConnection(fails_at="INSERT")
    with pytest.raises(RuntimeError):
        StagedElsewhere("jdbc:none", lambda: broken)(spark.range(3), "raw_logs", "live", 7)
    assert broken.said[-2:] == ["rollback", "close"] and "commit" not in broken.said


@pytest.mark.parametrize("low, high, parts", [(0, 99, 8), (5, 6, 8), (-3, 3, 2), (7, 7, 3), (0, 10, 1)])
def test_key_ranges_hold_every_row_once(spark, low, high, parts):
    ranges = key_ranges("k", low, high, parts)
    keys = spark.createDataFrame([(k,) for k in [None, *range(low - 3, high + 4)]], "k long")
    times = sum((F.expr(f"CASE WHEN {r} THEN 1 ELSE 0 END") for r in ranges), F.lit(0))
    assert len(ranges) <= parts and {r[0] for r in keys.select(times).collect()} == {1}
