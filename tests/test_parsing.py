"""Time text, JSON payloads, names, routes and table limits."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logtables.functions.names import snake_case
from logtables.functions.times import parse_event_time, utc_date, utc_hour
from logtables.operators import conform, normalize
from tests.rows import topic, wire

TEN = dt.datetime(2025, 1, 1, 10, 0)

TIMES = [
    ("2025-01-01T10:00:00.123456789Z", dt.datetime(2025, 1, 1, 10, 0, 0, 123456)),
    ("2025-01-01T10:00:00.000123Z", dt.datetime(2025, 1, 1, 10, 0, 0, 123)),
    ("2025-01-01T10:00:00.123Z", dt.datetime(2025, 1, 1, 10, 0, 0, 123000)),
    ("2025-01-01T10:00:00.5Z", dt.datetime(2025, 1, 1, 10, 0, 0, 500000)),
    ("2025-01-01T10:00:00Z", TEN),
    ("2025-01-01T15:30:00+05:30", TEN),
    ("2025-01-01T05:00:00-05:00", TEN),
    ("2025-01-01 10:00:00", TEN),
    ("2025-01-01T10:00:00", TEN),
    ("2025-01-01", dt.datetime(2025, 1, 1)),
    ("2025-02-30T10:00:00Z", None),
    ("1735725600", None),
    ("junk", None),
    ("", None),
    (None, None),
    ("10:00:00", None),
    ("2025", None),
    (" 2025-01-01T10:00:00Z", None),
    ("2025-01-01T24:00:00Z", None),
    ("2025-01-01T10:00:00Z\n", None),
    ("2025-01-01\n", None),
]


def test_event_time_shapes(spark):
    df = spark.createDataFrame([(s,) for s, _ in TIMES], "s string")
    got = [r[0] for r in df.select(parse_event_time("s")).collect()]
    assert got == [want for _, want in TIMES]


def test_event_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2025-01-01T10:00:00",)], "s string")
        micros = df.select(F.unix_micros(parse_event_time("s"))).first()[0]
        hour = df.select(utc_hour(parse_event_time("s")), utc_date(parse_event_time("s"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int(dt.datetime(2025, 1, 1, 10, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert tuple(hour) == (10, dt.date(2025, 1, 1))


# Made-up payloads for the test, several deliberately broken or mistyped.
PAYLOADS = [
    '{"timestamp":"2025-01-01T10:00:00Z","status":"500","latencyMs":1.5,"service":"web"}',
    '{"timestamp":"2025-01-01T10:00:00Z","status":3000000000,"userId":42,"service":{"name":"web"}}',
    '{"timestamp":"2025-01-01T10:00:00Z","Service":"web","extra":{"a":1},"level":"INFO"}',
    '{"timestamp":"2025-01-01T10:00:00Z","level":"in',
    '[{"timestamp":"2025-01-01T10:00:00Z"}]',
    "",
    "null",
    None,
    '{"level":"INFO"}',
    '{"timestamp":1735725600}',
]


def test_permissive_payloads(spark):
    rows = normalize.parse_json_logs(topic(spark, PAYLOADS)).orderBy("offset").collect()
    assert (rows[0]["status"], rows[0]["latencyMs"], rows[0]["service"]) == (None, None, "web")
    assert (rows[1]["status"], rows[1]["userId"], rows[1]["service"]) == (None, "42", '{"name":"web"}')
    assert (rows[2]["service"], rows[2]["level"]) == (None, "INFO")
    for broken in rows[3:8]:
        assert all(broken[f] is None for f in ("timestamp", "level", "service", "status"))
    assert rows[9]["timestamp"] == "1735725600"


def test_reject_reasons(spark):
    rejects = normalize.untimed_rejects(topic(spark, PAYLOADS)).orderBy("offset").collect()
    got = [(r["offset"], r["reason"], r["raw_time"]) for r in rejects]
    assert got == [
        (3, "unparsable", None),
        (4, "unparsable", None),
        (5, "unparsable", None),
        (6, "unparsable", None),
        (7, "unparsable", None),
        (8, "missing_time", None),
        (9, "bad_time", "1735725600"),
    ]
    kept = normalize.normalize_logs(topic(spark, PAYLOADS)).count()
    assert kept + len(rejects) == len(PAYLOADS)


def test_field_type_errors(spark):
    rows = normalize.field_type_errors(topic(spark, PAYLOADS)).collect()
    got = sorted((r["offset"], r["field"], r["raw"]) for r in rows)
    assert got == [
        (0, "latencyMs", "1.5"),
        (0, "status", '"500"'),
        (1, "service", '{"name":"web"}'),
        (1, "status", "3000000000"),
        (1, "userId", "42"),
        (9, "timestamp", "1735725600"),
    ]


@pytest.mark.parametrize(
    "name, snake",
    [
        ("latencyMs", "latency_ms"),
        ("requestId", "request_id"),
        ("windowStart", "window_start"),
        ("requestID", "request_id"),
        ("HTTPStatus", "httpstatus"),
        ("_id", "_id"),
        ("event_time", "event_time"),
    ],
)
def test_snake_case(name, snake):
    assert snake_case(name) == snake


def test_table_limits(spark):
    payloads = [
        wire("2025-01-01T10:00:00Z", "INFO", "s" * 100, 200, 1),
        wire("2025-01-01T10:00:00Z", "INFO", "s" * 101, 200, 1),
        wire("2025-01-01T10:00:00Z", "INFO", "web", 200, 2147483648),
        wire("2025-01-01T10:00:00Z", "L" * 21, "é" * 101, 200, 1),
        wire("2025-01-01T10:00:00Z", "INFO", "日" * 100, 200, 2147483647),
    ]
    logs = normalize.normalize_logs(topic(spark, payloads))
    kept, rejects = conform.conform_to_table(logs)
    assert sorted(r["offset"] for r in kept.collect()) == [0, 4]
    got = sorted((r["offset"], r["column"], r["length"]) for r in rejects.collect())
    assert got == [(1, "service", 101), (2, "latency_ms", None), (3, "level", 21)]
