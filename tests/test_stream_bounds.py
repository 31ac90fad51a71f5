"""Streamed windows lie between two batch answers over the same records.

B keeps the windows that end at or before the final watermark (latest event time minus five
minutes).  F also drops each record whose window had already ended at the watermark set by the
records before it, ordered by append time, partition and offset.  A stream fed in append-time order
emits every F window, nothing outside B, and counts between the two.
"""

from __future__ import annotations

import pytest

from logtables.operators import reference_sql
from logtables.plans import folder_jobs

def _bounds(con, seconds: int):
    rows = con.execute(reference_sql.check("stream_window_bounds", seconds=seconds)).fetchall()
    return {(w, s): counts for w, s, *counts in rows}


def _check(rows, bounds, seconds):
    got = {(int(r["window_start"].timestamp()) // seconds, r["service"]): r for r in rows}
    for key, (b_events, b_errors, f_events, f_errors) in bounds.items():
        if f_events:
            assert key in got, f"window {key} is missing"
    for key, row in got.items():
        assert key in bounds, f"window {key} is not closed"
        b_events, b_errors, f_events, f_errors = bounds[key]
        assert f_events <= row["events"] <= b_events
        assert f_errors <= row["errors"] <= b_errors


def test_write_counts_add_up(spark, sf0001):
    counts = folder_jobs.write_counts(spark, sf0001).collect()
    assert {r["source"] for r in counts} == {"live", "history"}
    assert {r["table"] for r in counts} <= {"raw_logs", "service_metrics", "alerts"}
    totals = {}
    for r in counts:
        totals[(r["source"], r["table"])] = totals.get((r["source"], r["table"]), 0) + r["rows"]
    hybrid = {(r["source"], r["sink"]): r["rows"] for r in folder_jobs.run_hybrid(spark, sf0001).collect()}
    assert totals == {key: rows for key, rows in hybrid.items() if rows}
