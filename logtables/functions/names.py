"""Stored column names: the snake_case form of camelCase wire names."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

_LOWER_THEN_CAPITALS = re.compile(r"([a-z])([A-Z]+)")


def snake_case(name: str) -> str:
    """Insert '_' between a lower-case ASCII letter and the capitals after it, then lower-case.

    ``latencyMs`` -> ``latency_ms``, ``requestID`` -> ``request_id``, ``HTTPStatus`` -> ``httpstatus``.
    """
    return _LOWER_THEN_CAPITALS.sub(r"\1_\2", name).lower()


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column of ``df`` to its snake_case form."""
    return df.toDF(*[snake_case(c) for c in df.columns])
