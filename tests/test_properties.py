"""Properties over generated input: the event-time parser agrees with a plain-Python parser, kept
and rejected records partition the input, and tumbling windows account for every log."""

from __future__ import annotations

import datetime as dt
import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logtables.functions.times import parse_event_time
from logtables.operators import metrics, normalize
from tests.rows import topic

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

_ISO = re.compile(
    r"(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?(Z|[+-]\d{2}:\d{2})?)?", re.ASCII
)


def python_parse(text: str | None) -> dt.datetime | None:
    """The same rule written directly: naive UTC datetime, or None."""
    if text is None:
        return None
    m = _ISO.fullmatch(text)
    if not m:
        return None
    year, month, day, hour, minute, second, fraction, zone = m.groups()
    micros = int((fraction or "").ljust(6, "0")[:6] or 0)
    try:
        value = dt.datetime(
            int(year), int(month), int(day), int(hour or 0), int(minute or 0), int(second or 0), micros
        )
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        value -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return value


dates = st.builds(
    lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(1970, 2100), st.integers(0, 13), st.integers(0, 32)
)
times = st.builds(
    lambda h, m, s: f"{h:02d}:{m:02d}:{s:02d}", st.integers(0, 25), st.integers(0, 61), st.integers(0, 61)
)
fractions = st.one_of(st.just(""), st.text("0123456789", min_size=1, max_size=10).map(lambda f: "." + f))
zones = st.one_of(
    st.just(""),
    st.just("Z"),
    st.builds(
        lambda sign, h, m: f"{sign}{h:02d}:{m}",
        st.sampled_from("+-"),
        st.integers(0, 14),
        st.sampled_from(["00", "30", "45"]),
    ),
)
time_texts = st.one_of(
    dates,
    st.builds(
        lambda d, sep, t, f, z: d + sep + t + f + z,
        dates,
        st.sampled_from(["T", " ", "t", "_"]),
        times,
        fractions,
        zones,
    ),
    st.text(max_size=30),
    st.integers(0, 2_000_000_000).map(str),
    times,
)


@SETTINGS
@given(st.lists(time_texts, min_size=1, max_size=200))
def test_time_parser_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_event_time("t")).collect()]
    assert got == [python_parse(t) for t in texts]


def _payload(draw_time, level, status, latency, shape):
    # Made-up log records for the test; some shapes are deliberately truncated or wrapped.
    record = {"timestamp": draw_time, "level": level, "service": "svc", "status": status, "latencyMs": latency}
    text = json.dumps({k: v for k, v in record.items() if v is not None}, separators=(",", ":"))
    if shape == "truncated":
        return text[: len(text) // 2]
    if shape == "array":
        return f"[{text}]"
    if shape == "null":
        return None
    return text


payloads = st.builds(
    _payload,
    st.one_of(time_texts, st.none()),
    st.sampled_from(["INFO", "ERROR", " warn", None]),
    st.one_of(st.none(), st.integers(100, 599), st.just("503")),
    st.one_of(st.none(), st.integers(0, 5000), st.just(12.5)),
    st.sampled_from(["object", "object", "object", "truncated", "array", "null"]),
)


@SETTINGS
@given(st.lists(payloads, min_size=1, max_size=150))
def test_kept_and_rejected_partition_the_records(spark, texts):
    records = topic(spark, texts)
    kept = {r["offset"] for r in normalize.normalize_logs(records).select("offset").collect()}
    rejected = {r["offset"] for r in normalize.untimed_rejects(records).select("offset").collect()}
    assert kept.isdisjoint(rejected)
    assert kept | rejected == set(range(len(texts)))


@SETTINGS
@given(st.lists(payloads, min_size=1, max_size=150), st.sampled_from(["1 minute", "10 minutes", "1 hour"]))
def test_windows_account_for_every_log(spark, texts, window):
    logs = normalize.normalize_logs(topic(spark, texts))
    totals = metrics.service_metrics(logs, window).agg(F.sum("events"), F.sum("errors")).first()
    expected = logs.agg(F.count(F.lit(1)), F.count_if(F.col("status") >= 500)).first()
    assert (totals[0] or 0, totals[1] or 0) == (expected[0], expected[1])
