"""Copies of a payload go only within the time limit, in one micro-batch as in several."""

from __future__ import annotations

import datetime as dt

import pytest

from logtables.schemas import TOPIC
from logtables.sources.topic import read_topic_stream
from logtables.streaming.dedupe import drop_redeliveries, start_deduplicated_stream
from tests.rows import APPEND, record


def copies(minutes):
    return [record("same", k, appended=APPEND + dt.timedelta(minutes=m)) for k, m in enumerate(minutes)]


def test_copies_beyond_the_limit_stay(spark):
    rows = [*copies([0, 9, 9.5, 10, 31, 32, 120]), record(None, 90), record(None, 91)]
    kept = drop_redeliveries(spark.createDataFrame(rows, TOPIC)).collect()
    assert sorted(r["offset"] for r in kept) == [0, 4, 6, 90, 91]


@pytest.mark.parametrize("cuts", [[0, 3], [0, 1, 2, 3]])
def test_the_stream_keeps_the_same_copies_however_it_is_cut(spark, tmp_path, cuts):
    rows = copies([0, 5, 120])
    for low, high in zip(cuts, cuts[1:], strict=False):
        spark.createDataFrame(rows[low:high], TOPIC).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        start_deduplicated_stream(
            read_topic_stream(spark, f"{tmp_path}/landing"), f"{tmp_path}/t", f"{tmp_path}/d", f"{tmp_path}/c", "live", lambda r: r.select("offset"), shuffle_partitions=2
        ).awaitTermination()
    assert sorted(r["offset"] for r in spark.read.parquet(f"{tmp_path}/t").collect()) == [0, 2]
