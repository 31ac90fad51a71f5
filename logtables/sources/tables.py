"""The stored tables the dashboards read: raw logs, service metrics and the service catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_ranges(column: str, low: int, high: int, parts: int) -> list[str]:
    """SQL conditions that split a whole-numbered key into ``parts`` ranges, each row in exactly one.

    Keys from ``low`` to ``high`` are split evenly; the first range also takes what lies below, and nulls, the last what
    lies above, so that rows added since the bounds were looked up are read too.
    """
    edges = [low + (high - low + 1) * k // parts for k in range(1, parts)]
    edges = sorted({edge for edge in edges if edge > low})
    if not edges:
        return ["1 = 1"]
    middle = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(edges, edges[1:], strict=False)]
    return [f"{column} < {edges[0]} OR {column} IS NULL", *middle, f"{column} >= {edges[-1]}"]


def read_table(spark: SparkSession, path: str, file_format: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """A stored table in a folder."""
    return spark.read.format(file_format).options(**(options or {})).load(path)


def read_database_table(
    spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None, *, split_on: str = "id", parts: int = 8
) -> DataFrame:
    """A stored table in a database, read over ``parts`` connections at once, each with its own range of ``split_on``.

    A first small query asks for the bounds of the key.  Time ranges and column selections of the panels are passed
    on to the database.
    """
    bounds = spark.read.jdbc(url, f"(SELECT min({split_on}) AS low, max({split_on}) AS high FROM {table}) AS bounds", properties=properties)
    low, high = bounds.first()
    return spark.read.jdbc(url, table, predicates=key_ranges(split_on, int(low or 0), int(high or 0), parts), properties=properties)
