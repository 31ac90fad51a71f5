"""Lasting changes of a service's latency, found by two cumulative sums.

Only one row per service and minute reaches the search, already in time order, and the search keeps 60 numbers and two
sums, so neither a busy service nor a long history needs memory.
"""

from __future__ import annotations

import itertools
import statistics
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtables.operators.metrics import service_metrics

#: Minutes that set what is normal.
BASELINE = 60
#: In standard deviations: the most that one minute counts, how far off is still normal, and the sum that makes a shift.
#: Two minutes alone add 2 * (3 - 0.5) at most, which is not above 5.
LIMIT, SLACK, ALARM = 3.0, 0.5, 5.0


@dataclass
class _Excess:
    """How far the latency has been off in one direction since the sum was last 0."""

    direction: str
    sum: float = 0.0
    first: int = 0
    latencies: float = 0.0
    minutes: int = 0

    def add(self, off: float, start: int, latency: float) -> bool:
        """Count one more minute; true if the sum is now above the alarm."""
        if self.sum == 0:
            self.first, self.latencies, self.minutes = start, 0.0, 0
        self.sum = max(0.0, self.sum + off - SLACK)
        self.latencies += latency
        self.minutes += 1
        return self.sum > ALARM


def shifts_of_one(minutes: Iterator[tuple[int, float]]) -> Iterator[tuple[int, int, str, float, float]]:
    """The shifts in one service's ``(start, latency)`` rows: found at, shifted at, direction, mean before and after."""
    while len(normal := [latency for _, latency in itertools.islice(minutes, BASELINE)]) == BASELINE:
        steady = min(normal) == max(normal)
        mean, spread = (normal[0], 0.0) if steady else (statistics.fmean(normal), statistics.pstdev(normal))
        up, down = _Excess("up"), _Excess("down")
        for start, latency in minutes:
            off = latency - mean
            z = max(-LIMIT, min(LIMIT, off / spread)) if spread else LIMIT * ((off > 0) - (off < 0))
            alarms = [excess for excess, step in ((up, z), (down, -z)) if excess.add(step, start, latency)]
            if alarms:
                found = alarms[0]
                yield start, found.first, found.direction, mean, found.latencies / found.minutes
                break


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shifts of all services of a partition, which come one after another, each in time order."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    for service, own in itertools.groupby(rows, key=lambda row: row[0]):
        found = [(service, *shift) for shift in shifts_of_one((start, latency) for _, start, latency in own)]
        if found:
            kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.float64(), pa.float64()]
            columns = [pa.array(values, kind) for values, kind in zip(zip(*found, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["service", "found", "shifted", "direction", "before_ms", "after_ms"])


def latency_shifts(logs: DataFrame) -> DataFrame:
    """One row for each time at which a service became lastingly slower (``up``) or faster (``down``).

    The first 60 minutes with a latency set the mean and deviation; minutes without one are skipped.  After a shift the
    search starts anew, with the next 60 minutes as what is normal.  ``shifted_at`` is where the change began,
    ``found_at`` where it was certain, ``after_ms`` the mean of the minutes between.  A null service is one of its own.
    """
    minutes = service_metrics(logs).where(F.col("latency_ms").isNotNull())
    ordered = (
        minutes.select("service", F.unix_micros("window_start").alias("start"), "latency_ms")
        .repartition("service")
        .sortWithinPartitions("service", "start")
    )
    found = ordered.mapInArrow(_search, "service string, found long, shifted long, direction string, before_ms double, after_ms double")
    times = [F.timestamp_micros(name).alias(f"{name}_at") for name in ("found", "shifted")]
    return found.select("service", *times, "direction", "before_ms", "after_ms")
