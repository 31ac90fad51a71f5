"""Small topic records built by the tests.  All payloads are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from logtables.schemas import TOPIC

UTC = dt.timezone.utc
APPEND = dt.datetime(2025, 1, 1, 12, 0, tzinfo=UTC)


def record(payload: str | None, offset: int, partition: int = 0, appended: dt.datetime = APPEND):
    value = None if payload is None else payload.encode("utf-8")
    return (None, value, "service-logs", partition, offset, appended, 1)


def wire(ts, level=None, service=None, status=None, latency=None, **extra) -> str:
    fields = {"timestamp": ts, "level": level, "service": service, "status": status, "latencyMs": latency}
    fields.update(extra)
    return json.dumps({k: v for k, v in fields.items() if v is not None}, separators=(",", ":"))


def topic(spark, payloads):
    rows = [record(p, i) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, TOPIC)


# The boundary rows: window edges, status and latency thresholds, null groups, a bad time.
GOLDEN = [
    wire("2025-01-01T10:00:00Z", "INFO", "web", 200, 100),
    wire("2025-01-01T10:00:59.999999Z", "ERROR", "web", 500, 300),
    wire("2025-01-01T10:01:00Z", "WARN", "web", 499, 2000),
    wire("2025-01-01T10:01:10Z", "INFO", "web", 200, 2001),
    wire("2025-01-01T10:00:30Z", "ERROR", "auth"),
    wire("2025-01-01T10:00:40Z", "INFO", "auth", 503),
    wire("2025-01-01T10:00:20Z", "INFO", None, None, 2500),
    wire("junk", "ERROR", "web", 500, 10),
]
