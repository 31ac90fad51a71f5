"""A topic without a closed window or an alert gives empty tables, not an error."""

from __future__ import annotations

from logtables.plans import folder_jobs
from logtables.schemas import ALERT_COLUMNS, METRIC_COLUMNS, TOPIC
from tests.rows import record, wire


def test_one_quiet_record_gives_no_metrics_and_no_alerts(spark, tmp_path):
    payload = wire("2025-01-01T10:00:00Z", "INFO", "web", 200, 10)
    spark.createDataFrame([record(payload, 0)], TOPIC).write.parquet(str(tmp_path / "log_messages.parquet"))
    metrics = folder_jobs.stream_service_metrics(spark, str(tmp_path))
    alerts = folder_jobs.stream_alerts(spark, str(tmp_path))
    assert (metrics.columns, metrics.count()) == (METRIC_COLUMNS, 0)
    assert (alerts.columns, alerts.count()) == (["partition", "offset", *ALERT_COLUMNS], 0)
