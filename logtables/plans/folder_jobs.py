"""Every report and job of the library run over one folder of Parquet tables.

The folder holds ``log_messages`` (an export of the live topic), ``log_documents`` (the history
collection), ``log_store`` (stored raw logs), ``metric_rows`` (stored one-minute metrics) and
``service_catalog``, each as ``<name>.parquet``.  Each function takes ``(spark, data_dir)`` and
returns a DataFrame; jobs that write tables put them under the session's shared checkpoint folder.
Each sets the session time zone to UTC, the zone of every log time, so results print in UTC.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from logtables.functions.names import snake_case
from logtables.operators import alerts, conform, dashboards, delivery, failures, metrics, normalize, outages, reports
from logtables.operators import anomalies, context, pseudonyms, session_paths, shifts, templates, totals, usage
from logtables.operators import catalog as catalog_reports
from logtables.operators import sessions
from logtables.plans import backfill, consolidation, hybrid, live, recovery
from logtables.plans.layout import SINKS, Tables, read_sink, written_rows
from logtables.plans.layout import raw_rows as layout_raw_rows
from logtables.schemas import ALERT, ALERT_COLUMNS, LOG, LOG_COLUMNS, METRIC_COLUMNS, METRICS, RAW_LOG_TEXT_LIMITS
from logtables.session import run_dir, use_utc
from logtables.sinks import tables as sinks
from logtables.sources.history import history_or_empty as load_history
from logtables.sources.history import profile_history as _profile_history
from logtables.sources.history import read_log_history
from logtables.sources.tables import read_table
from logtables.sources.topic import read_topic, read_topic_stream
from logtables.streaming import carried, dedupe, silence
from logtables.streaming import recovery as streaming_recovery
from logtables.streaming import metrics as streaming_metrics
from logtables.streaming.writers import start_table_stream

# The one-day range the range examples use.
DAY_START = "2026-03-05T00:00:00Z"
DAY_END = "2026-03-06T00:00:00Z"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, table_path(data_dir, name))


def log_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "log_store")


def metric_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "metric_rows")


def log_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_topic(spark, table_path(data_dir, "log_messages"))


def log_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "log_documents")


# Dashboards over stored logs and metrics.


def time_range(spark: SparkSession, data_dir: str, start: str = DAY_START, end: str = DAY_END) -> DataFrame:
    return dashboards.time_range(log_store(spark, data_dir), start, end)


def metrics_time_range(spark: SparkSession, data_dir: str, start: str = DAY_START, end: str = DAY_END) -> DataFrame:
    return dashboards.metrics_time_range(metric_rows(spark, data_dir), start, end)


def level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.level_counts(log_store(spark, data_dir))


def events_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.events_by_service(metric_rows(spark, data_dir))


def errors_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.errors_by_service(metric_rows(spark, data_dir))


def top_services_by_volume(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return dashboards.top_services_by_volume(metric_rows(spark, data_dir), n)


def top_services_by_errors(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return dashboards.top_services_by_errors(metric_rows(spark, data_dir), n)


def logs_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.logs_by_hour(log_store(spark, data_dir))


def errors_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.errors_by_hour(log_store(spark, data_dir))


def latest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.latest_errors(metric_rows(spark, data_dir))


def latency_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.latency_series(metric_rows(spark, data_dir))


def volume_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.volume_series(metric_rows(spark, data_dir))


# Metrics.


def service_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.service_metrics(log_store(spark, data_dir))


def hourly_service_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.hourly_service_metrics(log_store(spark, data_dir))


def sliding_service_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.sliding_service_metrics(log_store(spark, data_dir))


def history_service_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.service_metrics(normalize.normalize_documents(log_documents(spark, data_dir)))


def service_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.service_rates(metric_rows(spark, data_dir))


def dedupe_stored_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.dedupe_stored_metrics(metric_rows(spark, data_dir))


# Alerts.


def detect_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.detect_alerts(log_store(spark, data_dir), keys=("id",))


def history_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = normalize.normalize_documents(log_documents(spark, data_dir))
    return alerts.detect_alerts(docs, keys=("doc_id",))


def critical_latency_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = _read(spark, data_dir, "service_catalog")
    return alerts.critical_latency_alerts(log_store(spark, data_dir), catalog)


def error_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.error_rate_alerts(log_store(spark, data_dir))


def alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.alert_counts(log_store(spark, data_dir))


# Reports.


def service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.service_health(log_store(spark, data_dir))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.latency_percentiles(log_store(spark, data_dir))


def active_users_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.active_users_by_service(log_store(spark, data_dir))


def slowest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.slowest_requests(log_store(spark, data_dir))


def top_error_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_error_messages(log_store(spark, data_dir))


def endpoint_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.endpoint_latency(log_store(spark, data_dir))


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.status_counts(log_store(spark, data_dir))


def errors_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.errors_by_host(log_store(spark, data_dir))


# Topic records and history documents.


def parse_json_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.parse_json_logs(log_messages(spark, data_dir))


def normalize_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.normalize_logs(log_messages(spark, data_dir))


def untimed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.untimed_rejects(log_messages(spark, data_dir))


def field_type_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.field_type_errors(log_messages(spark, data_dir))


def clean_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.clean_documents(log_documents(spark, data_dir))


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.parse_document_times(log_documents(spark, data_dir))


def normalize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.normalize_documents(log_documents(spark, data_dir))


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.redelivered_messages(log_messages(spark, data_dir))


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.late_messages(log_messages(spark, data_dir))


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.ingest_lag(log_messages(spark, data_dir))


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return _profile_history(read_log_history(spark, table_path(data_dir, "log_documents")))


# Sinks and table layout.


def snake_case_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = log_documents(spark, data_dir).columns
    rows = [(i + 1, name, snake_case(name)) for i, name in enumerate(columns)]
    return spark.createDataFrame(rows, "position int, name string, snake_name string")


def append_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored logs written as batch 0 of ``store``, replayed, then an empty batch 1."""
    store = log_store(spark, data_dir)
    path = f"{run_dir(spark, 'append-batch')}/raw_logs"
    sinks.append_batch(store, path, "store", 0)
    sinks.append_batch(store, path, "store", 0)
    sinks.append_batch(store.limit(0), path, "store", 1)
    table = spark.read.parquet(path)
    return table.select(
        "source", F.col("batch_id").cast("bigint").alias("batch_id"), *[c for c in store.columns]
    )


def conform_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic's logs written to a table of bounded columns, and those set aside in its table of rejects."""
    logs = normalize.normalize_logs(log_messages(spark, data_dir))
    root = run_dir(spark, "conform")
    rejects = f"{root}/raw_logs_rejects"
    sinks.append_batch(logs, f"{root}/raw_logs", live.LIVE, 0, limits=RAW_LOG_TEXT_LIMITS, rejects_path=rejects)
    table = read_sink(spark, rejects)
    if table is None:
        table = conform.conform_to_table(logs.limit(0))[1]
    return table.select("partition", "offset", "column", "length")


def partition_logs_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{run_dir(spark, 'logs-by-date')}/log_store"
    sinks.partition_logs_by_date(log_store(spark, data_dir), path)
    return spark.read.parquet(path).groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"))


def combine_live_and_history(spark: SparkSession, data_dir: str) -> DataFrame:
    live = normalize.normalize_logs(log_messages(spark, data_dir))
    history = normalize.normalize_documents(log_documents(spark, data_dir))
    return normalize.combine_live_and_history(live, history)


def dashboards_both_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.level_counts(combine_live_and_history(spark, data_dir))


# History backfill.


def history_or_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return load_history(spark, table_path(data_dir, "log_documents"))


def _sink_rows(spark: SparkSession, tables: Tables, source: str) -> DataFrame:
    zeros = spark.createDataFrame([(sink, 0) for sink in SINKS], "sink string, rows bigint")
    held = written_rows(spark, tables, by=("source",)).where(F.col("source") == source).select("sink", "rows")
    return zeros.unionByName(held).groupBy("sink").agg(F.sum("rows").cast("bigint").alias("rows"))


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_history(spark, table_path(data_dir, "log_documents"), keep=("_id",))


def run_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    tables = Tables(run_dir(spark, "backfill"))
    backfill.run_backfill(spark, _history(spark, data_dir), tables)
    return _sink_rows(spark, tables, backfill.HISTORY)


def backfill_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """The backfill run twice into the same tables; its raw rows afterwards."""
    use_utc(spark)
    tables = Tables(run_dir(spark, "backfill-rerun"))
    for _ in range(2):
        backfill.run_backfill(spark, _history(spark, data_dir), tables)
    return backfill.backfill_raw_logs(spark, tables)


# Live stream.


def _slots(spark: SparkSession) -> int:
    """Shuffle and state partitions for a new stream: one per task slot."""
    return spark.sparkContext.defaultParallelism


def topic_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int = 100) -> DataFrame:
    """The topic export as a stream, so many files a micro-batch."""
    use_utc(spark)
    return read_topic_stream(spark, table_path(data_dir, "log_messages"), max_files_per_trigger=max_files_per_trigger)


def _live_run(spark: SparkSession, data_dir: str, label: str, sinks_: tuple[str, ...]) -> Tables:
    root = run_dir(spark, label)
    tables = Tables(f"{root}/tables")
    live.start_live(
        topic_stream(spark, data_dir), tables, f"{root}/checkpoints", sinks=sinks_, shuffle_partitions=_slots(spark)
    ).await_all()
    return tables


#: What a table holds, for a topic that gave it no rows.
REF = StructField("ref", StringType())
SINK_SCHEMAS = {
    "raw_logs": StructType([REF, *LOG.fields]),
    "service_metrics": METRICS,
    "alerts": StructType([REF, *ALERT.fields]),
}


def _live_table(spark: SparkSession, tables: Tables, sink: str) -> DataFrame:
    table = read_sink(spark, tables.path(sink))
    if table is None:
        return spark.createDataFrame([], SINK_SCHEMAS[sink])
    return table.where(F.col("source") == live.LIVE)


def _split_ref(table: DataFrame, columns: list[str]) -> DataFrame:
    parts = F.split(F.col("ref"), ":")
    return table.select(
        parts[0].cast("int").alias("partition"), parts[1].cast("bigint").alias("offset"), *columns
    )


def run_live(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _live_run(spark, data_dir, "live", SINKS)
    return _sink_rows(spark, tables, live.LIVE)


def stream_raw_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _live_run(spark, data_dir, "stream-raw", ("raw_logs",))
    return _split_ref(_live_table(spark, tables, "raw_logs"), LOG_COLUMNS)


def stream_service_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _live_run(spark, data_dir, "stream-metrics", ("service_metrics",))
    return _live_table(spark, tables, "service_metrics").select(*METRIC_COLUMNS)


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _live_run(spark, data_dir, "stream-alerts", ("alerts",))
    return _split_ref(_live_table(spark, tables, "alerts"), ALERT_COLUMNS)


def stream_error_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_dir(spark, "stream-error-rate")
    path = f"{root}/error_rate_alerts"
    alerts_stream = streaming_metrics.stream_error_rate_alerts(live.live_logs(topic_stream(spark, data_dir)))
    start_table_stream(
        alerts_stream, path, f"{root}/checkpoints/error_rate_live", live.LIVE, shuffle_partitions=_slots(spark)
    ).awaitTermination()
    table = read_sink(spark, path)
    if table is None:
        return spark.createDataFrame(
            [], "window_start timestamp, window_end timestamp, service string, events bigint, errors bigint"
        )
    return table.select("window_start", "window_end", "service", "events", "errors")


def run_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    root = run_dir(spark, "hybrid")
    tables = Tables(f"{root}/tables")
    hybrid.run_hybrid(
        spark,
        topic_stream(spark, data_dir),
        _history(spark, data_dir),
        tables,
        f"{root}/checkpoints",
        shuffle_partitions=_slots(spark),
    )
    zeros = spark.createDataFrame(
        [(source, sink, 0) for source in (live.LIVE, backfill.HISTORY) for sink in SINKS],
        "source string, sink string, rows bigint",
    )
    held = written_rows(spark, tables, by=("source",))
    return zeros.unionByName(held).groupBy("source", "sink").agg(F.sum("rows").cast("bigint").alias("rows"))


def write_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows written per source, table and batch by a hybrid run (live and history)."""
    use_utc(spark)
    root = run_dir(spark, "write-counts")
    tables = Tables(f"{root}/tables")
    hybrid.run_hybrid(
        spark,
        topic_stream(spark, data_dir),
        _history(spark, data_dir),
        tables,
        f"{root}/checkpoints",
        shuffle_partitions=_slots(spark),
    )
    return written_rows(spark, tables, by=("source", "batch_id")).select(
        "source", F.col("sink").alias("table"), F.col("batch_id").cast("bigint").alias("batch_id"), "rows"
    )


def live_service_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute service metrics over every timed topic record, as a batch with no watermark."""
    return metrics.service_metrics(normalize.normalize_logs(log_messages(spark, data_dir)))


# Catalog reports and deduplicated stream.


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "service_catalog")


def team_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_reports.team_health(log_store(spark, data_dir), _catalog(spark, data_dir))


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_reports.catalog_coverage(log_store(spark, data_dir), _catalog(spark, data_dir))


def stream_deduplicated_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live raw-log stream without redelivered copies, read back from its table."""
    root = run_dir(spark, "stream-dedupe")
    path = f"{root}/raw_logs"
    dedupe.start_deduplicated_stream(
        topic_stream(spark, data_dir),
        path,
        f"{root}/digests",
        f"{root}/checkpoints/raw_dedupe",
        live.LIVE,
        lambda records: layout_raw_rows(live.live_logs(records)),
        shuffle_partitions=_slots(spark),
    ).awaitTermination()
    table = read_sink(spark, path)
    return _split_ref(spark.createDataFrame([], SINK_SCHEMAS["raw_logs"]) if table is None else table, LOG_COLUMNS)


def _carrying_run(spark: SparkSession, records: DataFrame, step: carried.Step, label: str) -> DataFrame | None:
    """The table that a stream with carried rows fills."""
    root = run_dir(spark, label)
    carried.start_carrying_stream(
        records, step, f"{root}/found", f"{root}/carried", f"{root}/checkpoint", live.LIVE, shuffle_partitions=_slots(spark)
    ).awaitTermination()
    return read_sink(spark, f"{root}/found")


def stream_silence_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alarms that the topic as a stream raises for catalog services that went silent."""
    step = silence.silence_alarms(_catalog(spark, data_dir))
    table = _carrying_run(spark, silence.sightings(topic_stream(spark, data_dir)), step, "silence-alarms")
    if table is None:
        return spark.createDataFrame([], "service string, last_seen timestamp, alarm_time timestamp, team string")
    return table.select("service", "last_seen", "alarm_time", "team")


def stream_failure_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each failed request of the topic as a stream, when its user got through."""
    table = _carrying_run(spark, streaming_recovery.outcomes(topic_stream(spark, data_dir)), streaming_recovery.failure_recoveries(), "failure-recovery")
    columns = "partition int, offset bigint, failed_at timestamp, service string, user_id string, recovered_at timestamp"
    if table is None:
        return spark.createDataFrame([], columns)
    return table.select("partition", "offset", "failed_at", "service", "user_id", "recovered_at")


def latency_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.latency_anomalies(log_store(spark, data_dir))


def session_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_activity(log_store(spark, data_dir))


# Outages, failures and cleanup.


def incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    found = outages.incidents(log_store(spark, data_dir), _catalog(spark, data_dir))
    return found.select("service", "start_time", "end_time", "alerts", "users", "hosts", "team")


def silent_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return outages.silent_periods(log_store(spark, data_dir), _catalog(spark, data_dir))


def new_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return failures.new_failures(log_store(spark, data_dir))


def correlated_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return failures.correlated_failures(log_store(spark, data_dir))


def audit_stored_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.audit_stored_metrics(log_store(spark, data_dir), metric_rows(spark, data_dir))


def consolidate_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean log table written from both sources and read back."""
    tables = Tables(run_dir(spark, "consolidate"))
    consolidation.run_consolidation(log_messages(spark, data_dir), log_documents(spark, data_dir), tables)
    return consolidation.clean_logs(spark, tables)


def recover_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows that the recovery added to the raw logs, with the origin of their event time."""
    tables = Tables(run_dir(spark, "recover"))
    recovery.run_recovery(log_messages(spark, data_dir), tables)
    table = read_sink(spark, tables.raw_logs)
    if table is None:
        table = spark.createDataFrame([], SINK_SCHEMAS["raw_logs"]).withColumn("source", F.lit(None).cast("string"))
    origin = F.substring("source", len(recovery.PREFIX) + 1, 16)
    return _split_ref(table.withColumn("time_source", origin), ["time_source", *LOG_COLUMNS])


def latency_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return shifts.latency_shifts(log_store(spark, data_dir))


def failure_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_paths.failure_paths(log_store(spark, data_dir))


def failure_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    return templates.failure_templates(log_store(spark, data_dir))


# Tables derived from the stored logs.


def _rewritten(spark: SparkSession, table: DataFrame, label: str, day_of: str | None = None) -> DataFrame:
    """``table`` written as a whole, replacing what an earlier run wrote only once the new rows are there, and read back."""
    path = f"{run_dir(spark, label)}/{label}"
    sinks.append_batch(table, path, "store", 0, rerun=True, day_of=day_of)
    written = read_sink(spark, path)
    return table.limit(0) if written is None else written.select(*table.columns)


def usage_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and latencies of the last hour, day and week, from the table of summaries alone."""
    return usage.usage_by_range(_rewritten(spark, usage.usage_summaries(log_store(spark, data_dir)), "usage-summaries", "minute"))


def repair_stored_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored metrics corrected from the stored logs, written as a table."""
    return _rewritten(spark, metrics.repair_stored_metrics(log_store(spark, data_dir), metric_rows(spark, data_dir)), "repaired-metrics")


def pseudonymize_logs(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """The stored logs without personal data, written as a table to share.  Without a secret, a new one is drawn and forgotten."""
    shared = pseudonyms.pseudonymize_logs(log_store(spark, data_dir), secret or secrets.token_hex(32))
    return _rewritten(spark, shared, "shared-logs", "event_time")


def alert_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return context.alert_context(log_store(spark, data_dir), metric_rows(spark, data_dir))


def traffic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.traffic_totals(log_store(spark, data_dir), _catalog(spark, data_dir))
