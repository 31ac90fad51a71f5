"""Traffic by team, service and host with every subtotal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtables.operators.catalog import catalog_entries
from logtables.operators.joins import join_small
from logtables.operators.metrics import is_error

#: By the key columns that a level leaves out, as bits: team 4, service 2, host 1.
LEVELS = {0: "host", 1: "service", 3: "team", 7: "all"}


def traffic_totals(logs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Requests, errors, distinct users and mean latency per host, service and team, and over all.

    ``level`` tells a subtotal's null columns from a null team, service or host, which are groups of their own.  The team
    is that of the catalog service of exactly the same name.  Rows are summed per user first, so all levels are
    worked out from one row per service, host and user.
    """
    users = logs.groupBy("service", "host", "user_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(is_error()).alias("errors"),
        F.sum(F.col("latency_ms").cast("double")).alias("latency"),
        F.count("latency_ms").alias("timed"),
    )
    users = join_small(users, catalog_entries(catalog).select("service", "team"), "service", "left")
    keys = [F.col(name) for name in ("team", "service", "host")]
    totals = users.groupingSets([keys, keys[:2], keys[:1], []], *keys).agg(
        F.grouping_id().alias("left_out"),
        F.sum("requests").alias("requests"),
        F.sum("errors").alias("errors"),
        F.count_distinct("user_id").alias("users"),
        F.try_divide(F.sum("latency"), F.sum("timed")).alias("mean_latency_ms"),
    )
    level = F.element_at(F.create_map(*[F.lit(x) for pair in LEVELS.items() for x in pair]), F.col("left_out").cast("int"))
    return totals.select(level.alias("level"), "team", "service", "host", "requests", "errors", "users", "mean_latency_ms")
