"""Event-time parsing and UTC time bucketing.

Bucketing works on epoch microseconds, so results do not depend on the session time zone and stay
inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: an ISO-8601 date, optionally followed by 'T' or a space and a time of day
# with up to nine fraction digits, optionally ending in 'Z' or a +HH:mm / -HH:mm offset.
ISO_EVENT_TIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)
_HAS_ZONE = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"
_BARE_DATE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})\z"

MICROS_PER_SECOND = 1_000_000


def parse_event_time(text: Column | str) -> Column:
    """The instant an event-time text names, or null when it is not a usable date-time.

    Text without a zone is UTC and a bare date is midnight UTC.  Fractions beyond microseconds are
    truncated.  Impossible dates, bare times or years, epoch numbers and junk give null.
    """
    text = F.col(text) if isinstance(text, str) else text
    # The text is bound once as a lambda variable: when a filter on the result is pushed below the
    # projection that produced the text (such as a JSON parse), the parse is inlined once, not once
    # per reference.
    return F.transform(F.array(text), _parse_one)[0]


def _parse_one(text: Column) -> Column:
    with_time = F.regexp_replace(text, _BARE_DATE, "$1T00:00:00")
    zoned = F.when(with_time.rlike(_HAS_ZONE), with_time).otherwise(F.concat(with_time, F.lit("Z")))
    return F.when(text.rlike(ISO_EVENT_TIME), zoned.try_cast("timestamp"))


def _micros(ts: Column | str) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(ts)


def floor_time(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` that holds ``ts``."""
    step = seconds * MICROS_PER_SECOND
    micros = _micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day, 0 to 23, in UTC."""
    return F.pmod(F.floor(_micros(ts) / F.lit(3600 * MICROS_PER_SECOND)), F.lit(24)).cast("int")


def utc_hours(ts: Column | str) -> Column:
    """Whole hours since 1970."""
    return F.floor(_micros(ts) / F.lit(3600 * MICROS_PER_SECOND)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """Calendar date in UTC."""
    return F.date_from_unix_date(F.floor(_micros(ts) / F.lit(86400 * MICROS_PER_SECOND)).cast("int"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds, with microsecond precision."""
    return (_micros(end) - _micros(start)) / F.lit(float(MICROS_PER_SECOND))


def to_utc_timestamp_literal(value: str | dt.datetime | None) -> Column | None:
    """A timestamp literal for a range bound given as ISO text or a datetime (naive means UTC)."""
    if value is None:
        return None
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds
    return F.timestamp_micros(F.lit(micros))
