"""Joins against small tables, broadcast only behind a checked size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most rows a side may have to be broadcast to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def join_small(
    left: DataFrame, right: DataFrame, on: str, how: str = "inner", row_limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Join ``left`` with a side expected to be small.

    ``right`` is counted first and broadcast only when it holds at most ``row_limit`` rows; a larger
    side is joined with a shuffle on the key instead.  A full outer join cannot use a broadcast and
    always shuffles.
    """
    if how not in ("full", "full_outer", "outer") and right.count() <= row_limit:
        right = F.broadcast(right)
    return left.join(right, on=on, how=how)


def semi_join_small(left: DataFrame, right: DataFrame, on: str, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Rows of ``left`` whose ``on`` value appears in ``right``, each at most once."""
    keys = right.select(on).where(F.col(on).isNotNull()).distinct()
    return join_small(left, keys, on, "left_semi", row_limit)
