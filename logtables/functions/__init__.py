"""Column expressions shared by the operators: time parsing and bucketing, JSON checks, names, routes."""

from logtables.functions.payloads import is_json_object, json_fields_as_text, wire_type_errors
from logtables.functions.names import snake_case, snake_case_columns
from logtables.functions.times import (
    ISO_EVENT_TIME,
    floor_time,
    parse_event_time,
    seconds_between,
    to_utc_timestamp_literal,
    utc_date,
    utc_hour,
)

__all__ = [
    "ISO_EVENT_TIME",
    "floor_time",
    "is_json_object",
    "json_fields_as_text",
    "parse_event_time",
    "seconds_between",
    "snake_case",
    "snake_case_columns",
    "to_utc_timestamp_literal",
    "utc_date",
    "utc_hour",
    "wire_type_errors",
]
