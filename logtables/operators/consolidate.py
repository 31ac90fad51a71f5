"""One clean log table from both sources: tidy names, every event once."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtables.schemas import LOG_COLUMNS


def tidy_names(logs: DataFrame) -> DataFrame:
    """``logs`` with spaces around service and level gone, services in lower and levels in upper case.

    Only ASCII letters change case; an empty name becomes null.
    """

    def tidy(name: str, old: str, new: str) -> Column:
        return F.nullif(F.translate(F.trim(name), old, new), F.lit(""))

    upper, lower = string.ascii_uppercase, string.ascii_lowercase
    return logs.withColumns({"service": tidy("service", upper, lower), "level": tidy("level", lower, upper)})


def consolidate_logs(combined: DataFrame) -> DataFrame:
    """The rows of ``combine_live_and_history`` with tidy names and each event once.

    Rows that agree in all twelve log columns are copies of one event; ``copies`` counts them.  ``source`` and
    ``ref`` name the first: live before history, by partition and offset or by document id.  Copies are
    merged before the shuffle too.
    """
    is_live = F.col("source") == "live"
    place = [F.when(is_live, F.split_part("ref", F.lit(":"), F.lit(k)).try_cast("bigint")) for k in (1, 2)]
    first = F.struct((~is_live).alias("is_history"), place[0].alias("partition"), place[1].alias("offset"), "source", "ref")
    events = tidy_names(combined).groupBy(*LOG_COLUMNS).agg(F.min(first).alias("first"), F.count(F.lit(1)).alias("copies"))
    return events.select("first.source", "first.ref", "copies", *LOG_COLUMNS)
