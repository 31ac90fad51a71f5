"""Silence alarms and failure recovery: the same answer however the stream is cut, stopped and restarted."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from logtables.schemas import TOPIC
from logtables.sources.topic import read_topic_stream
from logtables.streaming import recovery, silence
from logtables.streaming.carried import start_carrying_stream
from tests.rows import UTC, record, wire

START = dt.datetime(2026, 3, 1, tzinfo=UTC)


def minutes(count: float) -> dt.datetime:
    return START + dt.timedelta(minutes=count)


def naive(moment: dt.datetime) -> dt.datetime:
    return moment.replace(tzinfo=None)


def run_in_cuts(spark, tmp_path, records, cuts, prepare, step):
    """Feed the records in slices, with a restart of the stream after each, and return its table."""
    root = f"{tmp_path}/{len(cuts)}"
    edges = [0, *cuts, len(records)]
    for low, high in zip(edges, edges[1:], strict=False):
        spark.createDataFrame(records[low:high], TOPIC).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        stream = prepare(read_topic_stream(spark, f"{root}/landing"))
        start_carrying_stream(stream, step, f"{root}/t", f"{root}/carried", f"{root}/c", "live", shuffle_partitions=2).awaitTermination()
    return spark.read.parquet(f"{root}/t")


CUTS = [[], [1, 2, 3, 4, 5, 6], [3]]


@pytest.mark.parametrize("cuts", CUTS)
def test_one_alarm_a_silence(spark, tmp_path, cuts):
    seen = [(0, "web"), (1, "auth"), (10, "web"), (20, "other"), (20.5, "web"), (31, None), (60, "web"), (61, "web")]
    records = [record(wire("junk", service=name), k, appended=minutes(at)) for k, (at, name) in enumerate(seen)]
    catalog = spark.createDataFrame([("web", "a", "x", True), ("auth", "b", "x", True), ("never", "c", "x", True)], "service string, team string, tier string, critical boolean")
    rows = run_in_cuts(spark, tmp_path, records, cuts, silence.sightings, silence.silence_alarms(catalog)).collect()
    found = sorted((r["service"], r["last_seen"], r["alarm_time"], r["team"]) for r in rows)
    expected = [("auth", 1, "b"), ("web", 10, "a"), ("web", 20.5, "a")]  # exactly ten minutes, as from 0 to 10, are none
    assert found == [(name, naive(minutes(at)), naive(minutes(at + 10)), team) for name, at, team in expected]


def test_an_alarm_is_raised_while_the_silence_lasts(spark, tmp_path):
    records = [record(wire("junk", service=name), k, appended=minutes(at)) for k, (at, name) in enumerate([(0, "web"), (11, "auth")])]
    catalog = spark.createDataFrame([("web", "a", "x", True)], "service string, team string, tier string, critical boolean")
    rows = run_in_cuts(spark, tmp_path, records, [1], silence.sightings, silence.silence_alarms(catalog))
    assert [r["service"] for r in rows.collect()] == ["web"]


@pytest.mark.parametrize("cuts", [[], [50, 51, 120], [100]])
def test_failures_find_the_first_success_within_ten_minutes(spark, tmp_path, cuts):
    draw = random.Random(4)
    requests = []
    at = 0.0
    for _ in range(200):
        at += draw.choice([0, 0.1, 1, 3])
        user = draw.choice(["hot", "hot", "hot", "u1", "u2", None])
        requests.append((at, draw.choice(["web", "auth", None]), user, draw.choice([200, 302, 404, 500, 503, None])))
    records = [record(wire("junk", service=s, status=c, userId=u), k, appended=minutes(at)) for k, (at, s, u, c) in enumerate(requests)]
    rows = run_in_cuts(spark, tmp_path, records, cuts, recovery.outcomes, recovery.failure_recoveries()).collect()
    expected = {}
    for k, (failed, service, user, status) in enumerate(requests):
        if service and user and status and status >= 500:
            later = [minutes(t) for t, s, u, c in requests if (s, u) == (service, user) and c and c < 400 and failed < t]
            later = [t for t in later if t - minutes(failed) <= dt.timedelta(minutes=10)]
            if later or minutes(at) - minutes(failed) >= dt.timedelta(minutes=15):
                expected[k] = naive(min(later)) if later else None
    assert {r["offset"]: r["recovered_at"] for r in rows} == expected and len(rows) == len(expected)
    assert any(expected.values()) and None in expected.values()
