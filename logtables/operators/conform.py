"""Rows a stored table cannot hold: text longer than its column, latency outside 32 bits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtables.schemas import INT32_MAX, INT32_MIN, RAW_LOG_TEXT_LIMITS


def _breaks(column: str, limit: int | None) -> tuple[Column, Column]:
    """(breaks the limit, reported length) for one column; nulls pass."""
    if limit is None:
        value = F.col(column)
        return (value < F.lit(INT32_MIN)) | (value > F.lit(INT32_MAX)), F.lit(None).cast("int")
    length = F.char_length(column)
    return length > F.lit(limit), length


def with_limit_check(
    logs: DataFrame, limits: Sequence[tuple[str, int | None]] = RAW_LOG_TEXT_LIMITS
) -> DataFrame:
    """``logs`` plus ``broken_column`` (the first column over its limit, in ``limits`` order, or null)
    and ``broken_length`` (its character count; null for a numeric range)."""
    name = F.lit(None).cast("string")
    length = F.lit(None).cast("int")
    for column, limit in reversed(list(limits)):
        breaks, size = _breaks(column, limit)
        name = F.when(breaks, F.lit(column)).otherwise(name)
        length = F.when(breaks, size).otherwise(length)
    return logs.withColumn("broken_column", name).withColumn("broken_length", length)


def conform_to_table(
    logs: DataFrame,
    limits: Sequence[tuple[str, int | None]] = RAW_LOG_TEXT_LIMITS,
) -> tuple[DataFrame, DataFrame]:
    """Split ``logs`` into (rows the table can hold, set-aside rows).

    Set-aside rows keep their columns plus ``column`` (the first breaking one) and ``length``.
    """
    checked = with_limit_check(logs, limits)
    kept = checked.where(F.col("broken_column").isNull()).drop("broken_column", "broken_length")
    rejects = checked.where(F.col("broken_column").isNotNull()).withColumnsRenamed(
        {"broken_column": "column", "broken_length": "length"}
    )
    return kept, rejects


def stamp_created_at(df: DataFrame) -> DataFrame:
    """Add the write time as ``created_at``, as the stored metrics and alerts tables carry."""
    return df.withColumn("created_at", F.current_timestamp())
