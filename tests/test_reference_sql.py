"""Every query with reference SQL returns exactly what that SQL returns, over the sf0.01 tables."""

from __future__ import annotations

import pytest

from logtables.operators import reference_sql
from logtables.plans import folder_jobs
from tests.compare import assert_same_rows

# Queries whose output order is part of the result: how many leading columns must be in order.
ORDERED = {
    "level_counts": 2,
    "events_by_service": 1,
    "errors_by_service": 2,
    "top_services_by_volume": 1,
    "top_services_by_errors": 1,
    "latest_errors": 1,
    "latency_series": 1,
    "volume_series": 1,
    "snake_case_columns": 1,
    "profile_history": 1,
    "dashboards_both_paths": 2,
}


def _check(spark, name, folder, con):
    result = getattr(folder_jobs, name)(spark, folder)
    expected = con.execute(reference_sql.load(name)).fetchall()
    columns = [d[0] for d in con.description]
    assert result.columns == columns
    assert_same_rows(result.collect(), expected, ORDERED.get(name))


@pytest.mark.parametrize("name", reference_sql.names())
def test_matches_reference_sql(name, spark, sf001, duck_sf001):
    _check(spark, name, sf001, duck_sf001)


@pytest.mark.parametrize("name", reference_sql.names())
def test_matches_reference_sql_on_odd_rows(name, spark, odd_dir, duck_odd):
    """The copy with nulls, repeated rows and repeated keys."""
    _check(spark, name, odd_dir, duck_odd)
