"""Usage summaries within their promised error, pseudonyms that hide and keep counts, repairs that settle."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from logtables.operators.metrics import repair_stored_metrics
from logtables.operators.pseudonyms import PERSONAL, pseudonymize_logs
from logtables.operators.usage import RANGES, usage_by_range, usage_summaries
from logtables.plans import folder_jobs


def test_usage_stays_within_its_error(spark, sf001):
    logs = folder_jobs.log_store(spark, sf001).select("event_time", "service", "user_id", "latency_ms").toPandas()
    end = logs["event_time"].max().floor("min") + dt.timedelta(minutes=1)
    rows = folder_jobs.usage_by_range(spark, sf001).collect()
    far = []
    for row in rows:
        inside = logs[logs["event_time"] >= end - dt.timedelta(minutes=RANGES[row["range"]])]
        own = inside[inside["service"].isna() if row["service"] is None else inside["service"] == row["service"]]
        users, times = own["user_id"].nunique(), own["latency_ms"].dropna()
        assert row["requests"] == len(own)
        far.append(abs(row["users"] - users) / max(1, users))
        for q in (50, 95, 99):
            value = row[f"p{q}"]
            assert (value is None) == (len(times) == 0)
            if value is not None:
                assert (times == value).any()
                assert (times < value).sum() <= (q / 100 + 0.02) * len(times) and (times <= value).sum() >= (q / 100 - 0.02) * len(times)
    assert rows and max(far) <= 0.1 and sum(f <= 0.05 for f in far) >= 0.95 * len(far)


def test_summaries_of_many_batches_answer_as_one(spark):
    draw = random.Random(1)
    start = dt.datetime(2026, 3, 1)
    rows = [(start + dt.timedelta(seconds=draw.randrange(7200)), draw.choice(["a", "b", None]), f"u{draw.randrange(3000)}", draw.choice([None, int(draw.expovariate(0.01))])) for _ in range(20_000)]
    logs = spark.createDataFrame(rows, "event_time timestamp, service string, user_id string, latency_ms int").withColumn("part", F.pmod(F.hash("event_time", "user_id"), F.lit(7)))
    parts = [usage_summaries(logs.where(F.col("part") == k)) for k in range(7)]
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    for row in usage_by_range(whole, {"all": 120}).collect():
        own = [r for r in rows if r[1] == row["service"]]
        users, times = len({r[2] for r in own}), sorted(r[3] for r in own if r[3] is not None)
        assert row["requests"] == len(own) and abs(row["users"] - users) <= 0.05 * users
        assert sum(t < row["p95"] for t in times) <= 0.97 * len(times) and sum(t <= row["p95"] for t in times) >= 0.93 * len(times)


def test_pseudonyms_hide_values_and_keep_counts(spark, odd_dir):
    logs = folder_jobs.log_store(spark, odd_dir).withColumn("id", F.monotonically_increasing_id())  # ids repeat there
    shared = pseudonymize_logs(logs, "made-up secret")
    assert shared.columns == ["id", "event_time", "level", "service", "route", "status", "latency_ms", "host", *PERSONAL]
    for name in PERSONAL:
        pairs = logs.select("id", F.col(name).alias("own")).join(shared.select("id", F.col(name).alias("hidden")), "id").distinct()
        assert pairs.where("(own IS NULL) <> (hidden IS NULL)").isEmpty()
        values = pairs.where("own IS NOT NULL").select("own", "hidden").distinct()
        assert values.join(logs.select(F.col(name).alias("hidden")), "hidden").isEmpty()
    counts = [[F.count_distinct(name) for name in PERSONAL]]
    assert logs.groupBy("host").agg(*counts[0]).exceptAll(shared.groupBy("host").agg(*counts[0])).isEmpty()
    assert shared.exceptAll(pseudonymize_logs(logs, "made-up secret")).isEmpty()
    other = pseudonymize_logs(logs, "another").select("user_id").where("user_id IS NOT NULL")
    assert other.join(shared, "user_id").isEmpty()
    assert "made-up secret" not in shared._jdf.queryExecution().toString()


def test_routes_hide_the_rows_own_identifiers(spark):
    row = (1, None, None, None, "/a/u7/12/x1/?q=u7", 200, 1, "h", "u7", "1.2.3.4", "", None)
    columns = "id long, event_time timestamp, level string, service string, path string, status int, latency_ms int, host string, user_id string, ip string, session_id string, request_id string"
    found = pseudonymize_logs(spark.createDataFrame([row, (2, *row[1:4], None, *row[5:])], columns), "s").collect()
    assert [r["route"] for r in found] == ["/a/{id}/{id}/x1/", None]


def test_repairing_twice_changes_no_count(spark, sf0001):
    logs = folder_jobs.log_store(spark, sf0001)
    once = repair_stored_metrics(logs, folder_jobs.metric_rows(spark, sf0001))
    twice = repair_stored_metrics(logs, once.withColumn("id", F.monotonically_increasing_id()))
    counts = ["window_start", "service", "events", "errors"]
    assert once.select(*counts).exceptAll(twice.select(*counts)).isEmpty()
    assert {r[0] for r in twice.select("change").distinct().collect()} <= {"same", "unchecked"}
