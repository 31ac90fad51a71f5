"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _value(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", float(f"{v:.9g}"))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(f"{float(v):.9g}")) if abs(v) < 2**53 else ("int", v)
    if hasattr(v, "__float__") and not isinstance(v, (str, bytes)):
        return ("num", float(f"{float(v):.9g}"))
    return ("v", v)


def normalize(rows) -> list[tuple]:
    return [tuple(_value(v) for v in row) for row in rows]


def assert_same_rows(actual, expected, ordered_by: int | None = None) -> None:
    """Equal as multisets; with ``ordered_by`` the first that many columns must also be in order."""
    a, e = normalize(actual), normalize(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    missing = Counter(e) - Counter(a)
    extra = Counter(a) - Counter(e)
    assert not missing and not extra, f"missing {list(missing.items())[:5]}, unexpected {list(extra.items())[:5]}"
    if ordered_by:
        assert [r[:ordered_by] for r in a] == [r[:ordered_by] for r in e], "rows are out of order"
