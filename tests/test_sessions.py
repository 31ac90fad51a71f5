"""Sessions when one session id holds most rows, against a plain-Python sessionizer."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from logtables.operators.sessions import session_activity
from tests.compare import assert_same_rows

BASE = dt.datetime(2025, 1, 1)


def python_sessions(rows, gap_seconds):
    """Sort each id's events and cut where the gap exceeds the limit."""
    by_id = {}
    for session_id, t, status in rows:
        if session_id is not None:
            by_id.setdefault(session_id, []).append((t, status))
    out = []
    for session_id, events in by_id.items():
        events.sort(key=lambda event: event[0])
        current = None
        for t, status in events:
            if current is None or (t - current["end"]).total_seconds() > gap_seconds:
                if current:
                    out.append(current)
                current = {"id": session_id, "start": t, "end": t, "requests": 0, "errors": 0}
            current["end"] = t
            current["requests"] += 1
            current["errors"] += int(status is not None and status >= 500)
        out.append(current)
    return [(s["id"], s["start"], s["end"], s["requests"], s["errors"]) for s in out]


def test_hot_session_split_over_slices(spark):
    rng = random.Random(7)
    rows = []
    t = BASE
    for _ in range(3000):
        # Mostly short gaps, sometimes longer than the limit, sometimes the same instant.
        t += dt.timedelta(seconds=rng.choice([0, 5, 60, 600, 1800, 1801, 4000]))
        rows.append(("hot", t, rng.choice([200, 500, None])))
    for i in range(200):
        rows.append((f"s{i % 17}", BASE + dt.timedelta(minutes=rng.randint(0, 20000)), rng.choice([200, 503])))
    rows.append((None, BASE, 500))
    df = spark.createDataFrame(rows, "session_id string, event_time timestamp, status int")
    spread = df.repartitionByRange(8, "session_id", "event_time").withColumn("slice", F.spark_partition_id())
    assert spread.where(F.col("session_id") == "hot").select("slice").distinct().count() >= 4
    got = session_activity(df, gap_seconds=1800, slices=8)
    assert_same_rows(got.collect(), python_sessions(rows, 1800))


def test_gap_boundary(spark):
    rows = [
        ("a", BASE, 200),
        ("a", BASE + dt.timedelta(seconds=1800), 200),
        ("a", BASE + dt.timedelta(seconds=3601), 500),
    ]
    df = spark.createDataFrame(rows, "session_id string, event_time timestamp, status int")
    got = sorted(tuple(r) for r in session_activity(df).collect())
    assert got == [
        ("a", BASE, BASE + dt.timedelta(seconds=1800), 2, 0),
        ("a", BASE + dt.timedelta(seconds=3601), BASE + dt.timedelta(seconds=3601), 1, 1),
    ]
