"""Whether users got through after a failed request, told as soon as it is known.

Records of a service share a partition of the topic, so a service's failures and successes come in the order of their
append times, however the stream is cut into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtables.functions.times import floor_time
from logtables.operators.metrics import is_error
from logtables.operators.normalize import RECORD_KEY, parse_json_logs
from logtables.streaming.carried import Step, latest_time

WITHIN_SECONDS = 600
#: How far partitions of the topic may be apart before an unanswered failure is given up.
SLACK_SECONDS = 300
FAILURE = (*RECORD_KEY, "at", "service", "user_id")


def outcomes(records: DataFrame) -> DataFrame:
    """Every topic record's append time, service, user and ``outcome``: ``failure``, ``success`` or null for neither."""
    decoded = parse_json_logs(records.withColumnRenamed("timestamp", "at"), keys=(*RECORD_KEY, "at"))
    outcome = F.when(is_error(), "failure").when(F.col("status") < 400, "success")
    known = F.col("userId").isNotNull() & F.col("service").isNotNull()
    return decoded.select(*RECORD_KEY, "at", "service", F.col("userId").alias("user_id"), F.when(known, outcome).alias("outcome"))


def failure_recoveries(within_seconds: int = WITHIN_SECONDS, slack_seconds: int = SLACK_SECONDS) -> Step:
    """The step from outcomes to ``partition, offset, failed_at, service, user_id, recovered_at``, one row per failure.

    ``recovered_at`` is the user's first success at the service after the failure and at most ``within_seconds`` later, or
    null.  Failures that may still be answered are carried on.  Requests of a user and service are looked at in slots of
    ``within_seconds``, each with the first success of the next, so no task needs all requests of a busy user.
    """

    def later(seconds: int) -> int:
        return seconds * 1_000_000

    def step(batch: DataFrame, carried: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        now = latest_time(batch, "at", carried)
        rows = batch.where(F.col("outcome").isNotNull())
        if carried is not None:
            rows = rows.unionByName(carried.select(*FAILURE, F.lit("failure").alias("outcome")))
        slot = floor_time("at", within_seconds)
        rows = rows.withColumn("slot", slot)
        firsts = rows.where("outcome = 'success'").groupBy("user_id", "service", "slot").agg(F.min("at").alias("at"))
        before = F.timestamp_micros(F.unix_micros("slot") - F.lit(later(within_seconds)))
        rows = rows.unionByName(firsts.select("user_id", "service", before.alias("slot"), "at", F.lit("success").alias("outcome")), allowMissingColumns=True)
        later_ones = Window.partitionBy("user_id", "service", "slot").orderBy(F.unix_micros("at").desc()).rangeBetween(Window.unboundedPreceding, -1)
        success = F.min(F.when(F.col("outcome") == "success", F.col("at"))).over(later_ones)
        failures = rows.withColumn("success", success).where("outcome = 'failure'")
        in_time = F.unix_micros("success") - F.unix_micros("at") <= F.lit(later(within_seconds))
        failures = failures.select(*FAILURE, F.when(in_time, F.col("success")).alias("recovered_at"))
        given_up = F.unix_micros(now) - F.unix_micros("at") >= F.lit(later(within_seconds + slack_seconds))
        done = F.col("recovered_at").isNotNull() | given_up
        found = failures.where(done).select(*RECORD_KEY, F.col("at").alias("failed_at"), "service", "user_id", "recovered_at")
        return found, failures.where(~done).select(*FAILURE, now.alias("latest"))

    return step
