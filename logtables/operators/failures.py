"""Reports on failed requests: when each kind first appeared, and which services fail together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtables.functions.times import floor_time
from logtables.operators.metrics import is_error


def failure_kind(message: Column | str) -> Column:
    """The first line of a message with every run of digits replaced by ``#``."""
    return F.regexp_replace(F.substring_index(message, "\n", 1), "[0-9]+", "#")


def new_failures(logs: DataFrame) -> DataFrame:
    """Per service and kind of failure: when it appeared first and last, the first row's id, requests and hosts.

    Messages that differ only in numbers or in later lines, such as stack frames, are one kind.  Failed requests
    without a message are left out.
    """
    failed = logs.where(is_error() & F.col("msg").isNotNull())
    kinds = failed.groupBy("service", failure_kind("msg").alias("failure")).agg(
        F.min(F.struct("event_time", "id")).alias("first"),
        F.max("event_time").alias("last_time"),
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("host").alias("hosts"),
    )
    return kinds.select(
        "service",
        "failure",
        F.col("first.event_time").alias("first_time"),
        "last_time",
        F.col("first.id").alias("first_id"),
        "requests",
        "hosts",
    )


def correlated_failures(logs: DataFrame, window_seconds: int = 600) -> DataFrame:
    """Pairs of services that fail in the same windows, with the share of their failing windows in common.

    Logs are reduced to one row per service and window before services meet, so the work after that grows
    with the services failing at a time and not with the logs.  Rows without a service are left out.
    """
    failed = logs.where(is_error() & F.col("service").isNotNull())
    failing = failed.select(floor_time("event_time", window_seconds).alias("window"), "service").distinct()
    one = failing.withColumnRenamed("service", "service_a")
    other = failing.withColumnRenamed("service", "service_b")
    pairs = one.join(other, "window").where("service_a < service_b")
    pairs = pairs.groupBy("service_a", "service_b").agg(F.count(F.lit(1)).alias("shared"))
    windows = failing.groupBy("service").agg(F.count(F.lit(1)).alias("windows"))
    for end in ("a", "b"):
        pairs = pairs.join(windows.toDF(f"service_{end}", f"windows_{end}"), f"service_{end}")
    overlap = F.col("shared") / (F.col("windows_a") + F.col("windows_b") - F.col("shared"))
    return pairs.select("service_a", "service_b", "windows_a", "windows_b", "shared", overlap.alias("overlap"))
