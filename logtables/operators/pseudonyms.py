"""Logs to share outside the team: the same traffic without personal data."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERSONAL = ("user_id", "ip", "session_id", "request_id")


def pseudonym(value: Column, key: bytes) -> Column:
    """A keyed hash (HMAC-SHA-256) of a text, as hex; null stays null.

    The padded keys go into the plan in place of the secret, which can't be computed back from them.
    """
    inner, outer = (F.unhex(F.lit(bytes(byte ^ pad for byte in key).hex())) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))), 256)


def column_key(secret: str, column: str) -> bytes:
    """A 64-byte key for one column, so that equal values of two columns get different pseudonyms."""
    return hashlib.sha512(f"{len(secret)}:{secret}{column}".encode()).digest()


def pseudonymize_logs(logs: DataFrame, secret: str) -> DataFrame:
    """``logs`` with users, addresses, sessions and requests under pseudonyms, the message left out and paths as routes.

    Equal values of a column share a pseudonym and different ones don't, so counts of distinct users stay the same.  In a
    route, ``{id}`` stands for each segment of digits and each that equals one of the row's own identifiers.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    own = F.array(*PERSONAL)
    segments = F.split(F.substring_index("path", "?", 1), "/")

    def is_id(segment: Column) -> Column:
        return segment.rlike(r"\A[0-9]+\z") | ((segment != "") & F.exists(own, lambda value: value.eqNullSafe(segment)))

    route = F.array_join(F.transform(segments, lambda segment: F.when(is_id(segment), "{id}").otherwise(segment)), "/")
    hidden = [pseudonym(F.col(name), column_key(secret, name)).alias(name) for name in PERSONAL]
    return logs.select("id", "event_time", "level", "service", route.alias("route"), "status", "latency_ms", "host", *hidden)
