"""Users and latencies of any time range, answered from small summaries instead of the raw logs.

A summary holds, for one minute and service, the number of requests, a sketch of the distinct users and one of the
latencies.  Summaries of a minute may come from several batches of logs: all of them merge, in any order, with the same
error as one sketch over all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtables.functions.times import floor_time

#: Sketch sizes: distinct counts are off by about 1.2 percent (one standard deviation), ranks by under 1 percent.
USERS_LOG_SIZE, LATENCY_SIZE = 13, 400
#: Minutes of each range, up to the latest one.
RANGES = {"hour": 60, "day": 1_440, "week": 10_080}


def usage_summaries(logs: DataFrame) -> DataFrame:
    """One summary per UTC minute and service (exact text, null a group of its own)."""
    return logs.groupBy(floor_time("event_time", 60).alias("minute"), "service").agg(
        F.count(F.lit(1)).alias("requests"),
        F.hll_sketch_agg("user_id", USERS_LOG_SIZE).alias("users"),
        F.count("latency_ms").alias("timed"),
        F.kll_sketch_agg_bigint(F.col("latency_ms").cast("bigint"), LATENCY_SIZE).alias("latencies"),
    )


def usage_by_range(summaries: DataFrame, ranges: dict[str, int] = RANGES) -> DataFrame:
    """Requests, estimated distinct users and latency percentiles per range and service.

    Each range ends with the latest minute that any summary holds.  Percentiles are values that occurred, null where no
    request had a latency.
    """
    latest = summaries.agg(F.max(F.unix_micros("minute"))).first()[0] or 0
    age = (F.lit(latest) - F.unix_micros("minute")) / 60_000_000
    asked = F.array(*[F.when(age < minutes, F.lit(name)) for name, minutes in ranges.items()])
    merged = summaries.where(age < max(ranges.values())).select(F.explode(F.array_compact(asked)).alias("range"), "*")
    merged = merged.groupBy("range", "service").agg(
        F.sum("requests").alias("requests"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users"),
        F.sum("timed").alias("timed"),
        F.kll_merge_agg_bigint("latencies", LATENCY_SIZE).alias("latencies"),
    )
    percentiles = [
        F.when(F.col("timed") > 0, F.kll_sketch_get_quantile_bigint("latencies", F.lit(q / 100))).cast("int").alias(f"p{q}") for q in (50, 95, 99)
    ]
    return merged.select("range", "service", "requests", "users", *percentiles)
