"""Reports that join stored logs to the service catalog.

Logs are aggregated per service first; only those few rows meet the catalog, so the join never
touches the raw rows and a hot service costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtables.operators.alerts import alert_condition
from logtables.operators.joins import join_small
from logtables.operators.metrics import is_error
from logtables.schemas import LATENCY_THRESHOLD_MS


def catalog_entries(catalog: DataFrame) -> DataFrame:
    """One entry per catalog service (the first team and tier by name, should a name repeat)."""
    return catalog.where(F.col("service").isNotNull()).groupBy("service").agg(
        F.min("team").alias("team"), F.min("tier").alias("tier"), F.max("critical").alias("critical")
    )


def team_health(logs: DataFrame, catalog: DataFrame, threshold_ms: int = LATENCY_THRESHOLD_MS) -> DataFrame:
    """Traffic, failures, latency and alerts per owning team and tier, over services the catalog
    lists under their exact name."""
    per_service = logs.groupBy("service").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_error()).alias("errors"),
        F.sum("latency_ms").alias("latency_sum"),
        F.count("latency_ms").alias("latency_count"),
        F.max("latency_ms").alias("max_latency_ms"),
        F.count_if(alert_condition(threshold_ms)).alias("alerts"),
    )
    owned = join_small(per_service, catalog_entries(catalog).select("service", "team", "tier"), "service")
    return owned.groupBy("team", "tier").agg(
        F.count(F.lit(1)).alias("services"),
        F.sum("events").alias("events"),
        F.sum("errors").alias("errors"),
        (F.sum("errors") / F.sum("events")).alias("error_rate"),
        F.try_divide(F.sum("latency_sum").cast("double"), F.sum("latency_count")).alias("avg_latency_ms"),
        F.max("max_latency_ms").alias("max_latency_ms"),
        F.sum("alerts").alias("alerts"),
    )


def catalog_coverage(logs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every logged service name and every catalog service, with how they match.

    ``exact``: the logged name is a catalog service.  ``variant``: it matches one only after trimming
    and lower-casing.  ``unknown``: it matches none (a null service included).  ``silent``: a catalog
    service with no logs under its name or a variant of it.  ``rows`` counts the logs.
    """
    names = logs.groupBy("service").agg(F.count(F.lit(1)).alias("rows"))
    listed = catalog_entries(catalog).groupBy(F.lower(F.trim("service")).alias("name")).agg(
        F.collect_set("service").alias("entries"), F.min("service").alias("first_entry")
    )
    keyed = names.withColumn("name", F.lower(F.trim("service")))
    matched = join_small(keyed, listed, "name", "full_outer")
    is_exact = F.coalesce(F.array_contains("entries", F.col("service")), F.lit(False))
    matched = matched.withColumn("catalog_service", F.when(is_exact, F.col("service")).otherwise(F.col("first_entry")))
    status = (
        F.when(F.col("rows").isNull(), F.lit("silent"))
        .when(F.col("entries").isNull(), F.lit("unknown"))
        .when(F.col("service") == F.col("catalog_service"), F.lit("exact"))
        .otherwise(F.lit("variant"))
    )
    return matched.select(
        "service",
        "catalog_service",
        status.alias("status"),
        F.coalesce(F.col("rows"), F.lit(0)).alias("rows"),
    )
