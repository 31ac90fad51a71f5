"""Live job: the topic as a stream, normalized once, fanned out to three replay-safe tables.

* ``raw_logs``: every normalized record, by day, no watermark; records without a usable event time go to
  the ``untimed_rejects`` quarantine from the same micro-batch.
* ``service_metrics``: one-minute windows per service under a five-minute watermark, each emitted
  once when it closes.
* ``alerts``: failed or slow records, no watermark, so late records alert too.

Each query has its own checkpoint (``raw_<source>``, ``aggs_<source>``, ``alerts_<source>``); a
restart resumes offsets and window state from it.  Batch ids restart at 0 with a new checkpoint, so
a new source name needs a new checkpoint folder.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logtables.operators.alerts import detect_alerts
from logtables.operators.normalize import normalize_logs, untimed_rejects
from logtables.plans.layout import Tables, raw_rows, record_ref
from logtables.schemas import LATENCY_THRESHOLD_MS
from logtables.streaming.metrics import DEFAULT_WATERMARK, stream_service_metrics
from logtables.sinks.tables import BatchWriter, append_batch
from logtables.streaming.writers import start_stream, start_table_stream

log = logging.getLogger(__name__)

LIVE = "live"


@dataclass
class LiveJob:
    """The running queries of the live job, by sink."""

    queries: dict[str, StreamingQuery] = field(default_factory=dict)

    def await_all(self, poll_seconds: float = 1.0) -> None:
        """Wait until every query has ended.  The first query to fail stops the others and its error
        is raised, whichever query it is."""
        pending = list(self.queries.values())
        try:
            while pending:
                for query in list(pending):
                    if query.awaitTermination(poll_seconds):
                        pending.remove(query)
        except Exception:
            self.stop()
            raise
        for sink, dropped in self.rows_dropped_as_late().items():
            if dropped:
                log.warning("%s: %d rows came behind the watermark and were dropped", sink, dropped)

    def rows_dropped_as_late(self) -> dict[str, int]:
        """Per sink, the rows Spark's stateful operators dropped behind the watermark, summed over the
        progress reports the query still holds (Spark counts them after partial aggregation)."""
        dropped = {}
        for sink, query in self.queries.items():
            total = 0
            for progress in query.recentProgress:
                for operator in progress.stateOperators or []:
                    total += operator.numRowsDroppedByWatermark or 0
            dropped[sink] = total
        return dropped

    def failed(self) -> bool:
        """True when a query has ended with an error."""
        return any(not q.isActive and q.exception() is not None for q in self.queries.values())

    def stop(self) -> None:
        for query in self.queries.values():
            if query.isActive:
                query.stop()


def live_logs(records: DataFrame) -> DataFrame:
    """Normalized topic records with their ``ref`` (``partition:offset``)."""
    return normalize_logs(records).withColumn("ref", record_ref())


def write_raw_batch(records: DataFrame, tables: Tables, source: str, batch_id: int, writer: BatchWriter = append_batch) -> None:
    """Write one micro-batch of topic records to ``raw_logs``, by day, and to ``untimed_rejects``."""
    writer(raw_rows(live_logs(records)), tables.raw_logs, source, batch_id, day_of="event_time")
    writer(untimed_rejects(records), tables.untimed, source, batch_id)


def stream_raw_logs_to_table(
    records: DataFrame,
    tables: Tables,
    checkpoints: str,
    source: str = LIVE,
    trigger: str | None = "available-now",
    *,
    writer: BatchWriter = append_batch,
    shuffle_partitions: int | None = None,
) -> StreamingQuery:
    """Append every normalized record to ``raw_logs`` and every untimed record, with its reason, to
    the ``untimed_rejects`` quarantine; checkpoint ``raw_<source>``.

    Both tables come from the same micro-batch, kept on the executors for the two writes (a
    micro-batch is bounded by the source's per-trigger cap), so each payload is read once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_raw_batch(batch, tables, source, batch_id, writer)
        finally:
            batch.unpersist()

    return start_stream(
        records,
        f"{checkpoints}/raw_{source}",
        write,
        name=f"raw_logs_{source}",
        trigger=trigger,
        shuffle_partitions=shuffle_partitions,
    )


def stream_metrics_to_table(
    logs: DataFrame,
    tables: Tables,
    checkpoints: str,
    source: str = LIVE,
    trigger: str | None = "available-now",
    *,
    window: str = "1 minute",
    watermark: str = DEFAULT_WATERMARK,
    writer: BatchWriter = append_batch,
    shuffle_partitions: int | None = None,
) -> StreamingQuery:
    """Append each closed window's service metrics to ``service_metrics``; checkpoint
    ``aggs_<source>`` holds the offsets and the open windows (in ``shuffle_partitions`` state
    partitions, fixed at the first start)."""
    return start_table_stream(
        stream_service_metrics(logs, window, watermark),
        tables.service_metrics,
        f"{checkpoints}/aggs_{source}",
        source,
        name=f"service_metrics_{source}",
        trigger=trigger,
        created_at=True,
        writer=writer,
        shuffle_partitions=shuffle_partitions,
    )


def stream_alerts_to_table(
    logs: DataFrame,
    tables: Tables,
    checkpoints: str,
    source: str = LIVE,
    trigger: str | None = "available-now",
    *,
    threshold_ms: int = LATENCY_THRESHOLD_MS,
    writer: BatchWriter = append_batch,
    shuffle_partitions: int | None = None,
) -> StreamingQuery:
    """Append an alert per failed or slow record to ``alerts``; checkpoint ``alerts_<source>``."""
    return start_table_stream(
        detect_alerts(logs, threshold_ms, keys=("ref",)),
        tables.alerts,
        f"{checkpoints}/alerts_{source}",
        source,
        name=f"alerts_{source}",
        trigger=trigger,
        created_at=True,
        writer=writer,
        shuffle_partitions=shuffle_partitions,
    )


def start_live(
    records: DataFrame,
    tables: Tables,
    checkpoints: str,
    *,
    source: str = LIVE,
    trigger: str | None = "available-now",
    threshold_ms: int = LATENCY_THRESHOLD_MS,
    window: str = "1 minute",
    watermark: str = DEFAULT_WATERMARK,
    sinks: tuple[str, ...] = ("raw_logs", "service_metrics", "alerts"),
    writer: BatchWriter = append_batch,
    shuffle_partitions: int | None = None,
) -> LiveJob:
    """Start the live queries over a streaming DataFrame of topic records, one per sink.

    ``writer`` puts batches into the tables, by default as Parquet folders.
    ``shuffle_partitions`` (default: the session setting) fixes each query's shuffle and state
    partitions at its first start.
    """
    logs = live_logs(records)
    common = {"writer": writer, "shuffle_partitions": shuffle_partitions}
    starters = {
        "raw_logs": lambda: stream_raw_logs_to_table(
            records, tables, checkpoints, source, trigger, **common
        ),
        "service_metrics": lambda: stream_metrics_to_table(
            logs, tables, checkpoints, source, trigger, window=window, watermark=watermark, **common
        ),
        "alerts": lambda: stream_alerts_to_table(
            logs, tables, checkpoints, source, trigger, threshold_ms=threshold_ms, **common
        ),
    }
    job = LiveJob()
    try:
        for sink in sinks:
            job.queries[sink] = starters[sink]()
    except Exception:
        job.stop()
        raise
    return job
