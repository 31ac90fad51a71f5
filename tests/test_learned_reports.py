"""Latency shifts, failing paths and message templates against plain Python; recovered records by example."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import re
from collections import Counter, defaultdict

import pytest

from logtables.operators.rejects import recover_rejects, rejected_objects, whole_members_end
from logtables.operators.session_paths import failure_paths
from logtables.operators.shifts import latency_shifts, shifts_of_one
from logtables.operators.templates import ENOUGH, failure_templates
from logtables.plans.layout import Tables, read_sink
from logtables.plans.recovery import run_recovery
from tests.rows import APPEND, topic

START = dt.datetime(2026, 3, 1)


def _minutes(service, latencies, skip=()):
    times = (START + dt.timedelta(minutes=k) for k in itertools.count() if k not in skip)
    return [(at, service, 200, latency) for at, latency in zip(times, latencies)]


def test_planted_shifts_are_found_and_spikes_are_not(spark):
    draw = random.Random(3)
    noise = [105 - 10 * (k % 2) for k in range(400)]
    slower = [x + (40 if k >= 200 else 0) for k, x in enumerate(noise)]
    spiky = [5000 if k % 40 == 39 and k > 60 else x for k, x in enumerate(noise)]
    flat = [7] * 100 + [6] * 100
    rows = _minutes("slower", slower, skip={10, 11, 90}) + _minutes("spiky", spiky) + _minutes(None, flat) + _minutes("short", [1, 900] * 20)
    rows.append((START, "short", 200, None))
    draw.shuffle(rows)
    logs = spark.createDataFrame(rows, "event_time timestamp, service string, status int, latency_ms bigint")
    found = {r["service"]: r for r in latency_shifts(logs).collect()}
    assert set(found) == {"slower", None}
    assert found["slower"]["direction"] == "up" and found["slower"]["shifted_at"] == START + dt.timedelta(minutes=203)
    assert found["slower"]["found_at"] == START + dt.timedelta(minutes=205)
    assert tuple(found[None])[1:] == (START + dt.timedelta(minutes=102), START + dt.timedelta(minutes=100), "down", 7.0, 6.0)


def test_two_minutes_alone_are_no_shift():
    normal = [(k, 100.0 + k % 2) for k in range(60)]
    assert not list(shifts_of_one(iter([*normal, (60, 9e9), (61, 9e9)])))
    assert [s[:3] for s in shifts_of_one(iter([*normal, (60, 9e9), (61, 9e9), (62, 9e9)]))] == [(62, 60, "up")]


def _paths(rows, min_share):
    sessions = defaultdict(list)
    for at, number, session, service, status in rows:
        if session is not None:
            sessions[session].append((at, number, service, status))
    taken, failed, counted = Counter(), Counter(), 0
    for events in sessions.values():
        events.sort(key=lambda e: e[:2])
        first_failure = next((k for k, e in enumerate(events) if (e[3] or 0) >= 500), None)
        named = [e[2] for e in events[:first_failure] if e[2] is not None]
        steps = [service for service, _ in itertools.groupby(named)]
        if len(steps) < 2:
            continue
        counted += 1
        paths = {(*pair, None) for pair in itertools.combinations(steps, 2)} | set(itertools.combinations(steps, 3))
        taken.update(paths)
        failed.update(paths if first_failure is not None else ())
    return {(*path, n, failed[path], failed[path] / n) for path, n in taken.items() if n >= min_share * counted}


@pytest.mark.parametrize("min_share", [0.02, 0.3])
def test_paths_equal_all_combinations(spark, min_share):
    draw = random.Random(5)
    rows = []
    for number in range(3000):
        hot = draw.random() < 0.03
        session = "hot" if hot else draw.choice([None, *(f"s{k}" for k in range(400))])
        service = draw.choice("abcdef" if hot else ["a", "b", "c", "d", None])
        rows.append((START + dt.timedelta(seconds=draw.randrange(2000)), number, session, service, draw.choice([200] * 9 + [None if hot else 503])))
    logs = spark.createDataFrame(rows, "event_time timestamp, id bigint, session_id string, service string, status int")
    found = {tuple(r) for r in failure_paths(logs, min_share, slices=16).collect()}
    assert found == _paths(rows, min_share)
    assert failure_paths(logs.limit(0)).count() == 0


def _templates(spark, messages, partitions=4):
    logs = spark.createDataFrame([(500, m) for m in messages], "status int, msg string").repartition(partitions)
    return {r["template"]: (r["requests"], r["messages"]) for r in failure_templates(logs).collect()}


def test_planted_templates_are_recovered(spark):
    # made-up failure messages
    names = [f"{a}{b}" for a in "abcdefgh" for b in "xyz"]
    messages = [f"no access for {name} on disk{k % 3}\n  at line {k}" for k, name in enumerate(names)]
    messages += [f"user {name} left {place}" for name in names for place in names[: ENOUGH + 1]]
    messages += [f"timeout after {k}ms" for k in (5, 17, 17)] + ["timeout after lunch", "", "", "two  spaces ", None]
    messages += [f"few {name}" for name in names[: ENOUGH - 1]]
    expected = {
        "user <*> left <*>": (24 * 21, 24 * 21),
        "timeout after <*>": (3, 2),
        "timeout after lunch": (1, 1),
        "": (2, 1),
        "two  spaces ": (1, 1),
        **{f"few {name}": (1, 1) for name in names[: ENOUGH - 1]},
        **{f"no access for {name} on disk{k % 3}": (1, 1) for k, name in enumerate(names)},
    }
    assert _templates(spark, messages) == expected
    assert _templates(spark, messages[::-1], 1) == expected
    assert _templates(spark, []) == {}


def test_each_message_fits_one_template(spark):
    draw = random.Random(8)
    words = [[f"{letter}{k}x" * (1 + k % 2) for k in range(size)] + [letter] for letter, size in zip("pqrs", (40, 2, 30, 1))]
    messages = {" ".join(draw.choice(column) for column in words) for _ in range(1500)}
    found = _templates(spark, sorted(messages))
    assert sum(n for _, n in found.values()) == len(messages)
    for place in range(4):
        alike = defaultdict(set)
        for message in messages:
            parts = message.split(" ")
            alike[(*parts[:place], *parts[place + 1 :])].add(parts[place])
        if any(len(kinds) >= ENOUGH for kinds in alike.values()):
            assert any(template.split(" ")[place] == "<*>" for template in found)
    for message in messages:
        assert any(re.fullmatch(re.escape(t).replace(re.escape("<*>"), "[^ ]*"), message) for t in found)


def test_beginnings_of_objects():
    whole = '{"a": "x,\\"\\u00e9é", "b": {"c": [1, {"d": null}], "e": -1.5e+3}, "f": true, "g": "h"}'.encode()
    commas = [whole.index(b', "b"'), whole.index(b', "f"'), whole.index(b', "g"')]
    for cut in range(len(whole)):
        assert whole_members_end(whole[:cut]) == max((c for c in commas if c < cut), default=0), whole[:cut]
    # made-up payloads that begin no object
    for broken in (whole, b'{"a":1,,', b'{"a":1,"b":tru3', b'{"a":1,"b":]', b'["a",', b'{"a":1,"b":2}}', b"{'a':1,", b'{"a":1,"b":1.5.', b"", b"null", b'{"a":NaN,"b'):
        assert whole_members_end(broken) == 0, broken


def test_rejects_are_recovered_or_lost(spark):
    # made-up payloads, several of them deliberately broken
    payloads = [
        '{"timestamp":"2025-01-01T10:00:00Z","service":"fine"}',
        '{"timestamp":"1735725600","service":"a","latencyMs":5}',
        '{"timestamp":1735725600,"service":"b"}',
        '{"timestamp":"junk","service":"c","status":"503"}',
        '[{"timestamp":"2025-01-01T10:00:00Z","service":"d"}]',
        '{"timestamp":"2025-01-01T10:00:00Z","service":"e","msg":"cut, of',
        '{"service":"f"',
        '[{"service":"g"},{"service":"g"}]',
        "",
        None,
        "{}",
    ]
    records = topic(spark, payloads)
    rows = {r["offset"]: r for r in recover_rejects(rejected_objects(records)).collect()}
    assert {k: (r["time_source"], r["service"]) for k, r in rows.items()} == {
        1: ("epoch", "a"), 2: ("epoch", "b"), 3: ("append", "c"), 4: ("text", "d"), 5: ("text", "e"), 10: ("append", None),
    }
    assert rows[5]["msg"] is None and rows[1]["latency_ms"] == 5 and rows[3]["status"] is None
    assert rows[3]["event_time"] == APPEND.replace(tzinfo=None)
    assert rows[1]["event_time"] == rows[4]["event_time"] == dt.datetime(2025, 1, 1, 10)


def test_recovery_twice_leaves_one_copy(spark, tmp_path):
    records = topic(spark, ['{"service":"a"}', "[]", '{"timestamp":"2025-01-01"}', '{"timestamp":"1735725600"}'])
    tables = Tables(str(tmp_path))
    first = run_recovery(records, tables)
    assert run_recovery(records, tables) == first == {"recovered-text": 0, "recovered-epoch": 1, "recovered-append": 1, "lost_records": 1}
    assert read_sink(spark, tables.raw_logs).count() == 2
    assert [r["ref"] for r in read_sink(spark, tables.lost_records).collect()] == ["0:1"]
