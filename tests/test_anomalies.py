"""Latency anomalies on hand-built minutes, and against their DuckDB SQL where anomalies occur."""

from __future__ import annotations

import datetime as dt
import os

from logtables.operators import normalize, reference_sql
from logtables.operators.anomalies import latency_anomalies
from logtables.plans import folder_jobs
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck
from tests.rows import topic, wire


def test_spike_after_steady_minutes(spark):
    steady = [wire(f"2025-01-01T10:{m:02d}:00Z", "INFO", "web", 200, 100 + (m % 3)) for m in range(12)]
    spike = [wire("2025-01-01T10:12:30Z", "INFO", "web", 200, 900)]
    short = [wire(f"2025-01-01T11:{m:02d}:00Z", "INFO", "api", 200, 100 + m) for m in range(5)]
    late_spike = [wire("2025-01-01T11:05:00Z", "INFO", "api", 200, 5000)]
    logs = normalize.normalize_logs(topic(spark, steady + spike + short + late_spike))
    rows = latency_anomalies(logs).collect()
    assert [(r["service"], r["window_start"]) for r in rows] == [("web", dt.datetime(2025, 1, 1, 10, 12))]
    assert rows[0]["z_score"] > 3


def test_matches_reference_sql_where_anomalies_occur(spark):
    folder = os.path.join(data_root(), "sf0.1")
    con = duck(folder)
    expected = con.execute(reference_sql.load("latency_anomalies")).fetchall()
    assert expected
    assert_same_rows(folder_jobs.latency_anomalies(spark, folder).collect(), expected)
