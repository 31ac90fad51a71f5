"""The command-line runner lists the reports and writes one."""

from __future__ import annotations

import tempfile

from logtables.__main__ import main, runnable


def test_lists_every_report():
    names = runnable()
    assert {"level_counts", "run_backfill", "stream_raw_logs", "service_health"} <= set(names)
    assert "table_path" not in names


def test_writes_a_report(spark, sf0001):
    out = f"{tempfile.mkdtemp(prefix='cli-')}/level_counts"
    assert main(["level_counts", sf0001, out, "--format", "json"]) == 0
    written = spark.read.json(out)
    assert set(written.columns) == {"log_level", "count"}
    assert written.count() > 0
