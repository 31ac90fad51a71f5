"""Alert queries against SQL (but for the processing time), and approximate queries against exact
answers within their promised error."""

from __future__ import annotations

import pytest

from logtables.operators import reference_sql
from logtables.plans import folder_jobs
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name", reference_sql.alert_queries())
def test_alerts_match_sql(name, spark, sf001, duck_sf001):
    result = getattr(folder_jobs, name)(spark, sf001)
    assert "alert_time" in result.columns
    assert result.select("alert_time").distinct().count() == 1
    expected = duck_sf001.execute(reference_sql.without_alert_time(name)).fetchall()
    assert_same_rows(result.drop("alert_time").collect(), expected)


def test_latency_percentiles_rank_error(spark, sf001, duck_sf001):
    result = folder_jobs.latency_percentiles(spark, sf001).collect()
    groups = duck_sf001.execute(reference_sql.check("latency_values_by_hour")).fetchall()
    assert len(result) == len(groups)
    exact = {(h.replace(tzinfo=None), s): v for h, s, v in groups}
    for row in result:
        values = exact[(row["hour"], row["service"])]
        if not values:
            assert (row["p50"], row["p95"], row["p99"]) == (None, None, None)
            continue
        n = len(values)
        for q, got in ((0.5, row["p50"]), (0.95, row["p95"]), (0.99, row["p99"])):
            assert got in values
            below = sum(v < got for v in values)
            at_or_below = sum(v <= got for v in values)
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


def test_active_users_estimate(spark, sf001, duck_sf001):
    result = folder_jobs.active_users_by_service(spark, sf001).collect()
    rows = duck_sf001.execute(reference_sql.check("distinct_users_by_day")).fetchall()
    exact = {(d, s): n for d, s, n in rows}
    assert len(result) == len(exact)
    errors = []
    for row in result:
        true = exact[(row["day"], row["service"])]
        if true == 0:
            assert row["users"] == 0
            continue
        errors.append(abs(row["users"] - true) / true)
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
