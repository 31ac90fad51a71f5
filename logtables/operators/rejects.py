"""Logs recovered from records that normalization drops: without a usable time, cut off, or wrapped in an array."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from logtables.functions.payloads import is_json_object, json_object
from logtables.functions.times import parse_event_time
from logtables.operators.normalize import RECORD_KEY, parse_json_logs
from logtables.schemas import WIRE_FIELDS, WIRE_TO_LOG

#: Where a recovered row's event time comes from: its time text, that text as Unix seconds, or the time of appending.
TIME_SOURCES = ("text", "epoch", "append")

_PARTS = re.compile(r'"(?:[^"\\]++|\\.)*+("?)|[\[\]{},]', re.DOTALL)
#: What can complete a value that was cut off outside a string: a number, a word, a member, a key's value.
_ENDINGS = ["", "0", ":0", '"":0', *(word[k:] for word in ("true", "false", "null") for k in range(1, len(word)))]
#: The same inside a string, which may be cut within an escape and may be a key.
_STRING_ENDINGS = [escape + '"' + value for escape in ("", "\\", "0", "00", "000", "0000") for value in ("", ":0")]


def _is_json(text: str) -> bool:
    def no_constant(name: str) -> None:
        raise ValueError(f"{name} is not standard JSON")

    try:
        json.loads(text, parse_int=str, parse_float=str, parse_constant=no_constant)
    except (ValueError, RecursionError):
        return False
    return True


def whole_members_end(payload: bytes) -> int:
    """Where the last outer comma of a cut-off JSON object stands; 0 if there is none or the payload is anything else.

    A payload is the beginning of an object if some ending completes it.
    """
    text = payload.decode("latin-1")  # a character per byte; all that structures JSON is ASCII
    closing, comma, in_string = [], 0, False
    if not text.lstrip(" \t\r\n").startswith("{"):
        return 0
    for part in _PARTS.finditer(text):
        mark = part[0][0]
        if mark == '"':
            in_string = not part[1]
        elif mark in "{[":
            closing.append("}" if mark == "{" else "]")
        elif mark == ",":
            comma = part.start() if len(closing) == 1 else comma
        elif closing.pop() != mark or not closing:
            return 0
    rest = "".join(reversed(closing))
    complete = comma and any(_is_json(text + ending + rest) for ending in (_STRING_ENDINGS if in_string else _ENDINGS))
    return comma if complete else 0


@F.pandas_udf(IntegerType())
def _whole_members_end(payloads: pd.Series) -> pd.Series:
    return payloads.map(lambda payload: 0 if payload is None else whole_members_end(bytes(payload)))


def rejected_objects(records: DataFrame, keys: Sequence[str] = RECORD_KEY) -> DataFrame:
    """The records without a usable time: ``keys``, ``appended``, ``payload`` and ``value``, the JSON object in it.

    A payload that isn't an object may be an array of one, or the beginning of one; then the members before the last
    outer comma count, since the one behind it may be incomplete.  ``value`` is null where nothing can be recovered.
    """
    text = F.col("value").cast("string")
    time = json_object(text, "struct<timestamp:string>").getField("timestamp")
    rejects = records.where(parse_event_time(time).isNull()).select(*keys, F.col("timestamp").alias("appended"), F.col("value").alias("payload"))
    text = F.col("payload").cast("string")
    inner = F.regexp_extract(text, r"(?s)\A\s*+\[(.*)\]\s*\z", 1)
    whole = F.when(is_json_object(text), text).when(is_json_object(inner), inner)
    read = rejects.withColumn("whole", whole)
    end = _whole_members_end(F.when(F.col("whole").isNull(), F.col("payload")))
    begun = F.concat(F.substring("payload", F.lit(1), F.col("end")), F.lit(b"}")).cast("string")
    value = F.coalesce("whole", F.when(F.col("end") > 0, begun))
    return read.withColumn("end", end).select(*keys, "appended", "payload", value.alias("value"))


def recover_rejects(objects: DataFrame, keys: Sequence[str] = RECORD_KEY) -> DataFrame:
    """Log rows from ``rejected_objects``, with ``time_source`` telling how far to trust the event time."""
    wire = parse_json_logs(objects.where(F.col("value").isNotNull()), keys, ["appended"])
    seconds = F.when(F.col("timestamp").rlike(r"\A[0-9]{10}\z"), F.timestamp_seconds(F.col("timestamp").try_cast("bigint")))
    timed = wire.withColumn("parsed", parse_event_time("timestamp")).withColumn("seconds", seconds)
    text, epoch, append = TIME_SOURCES
    source = F.when(F.col("parsed").isNotNull(), text).when(F.col("seconds").isNotNull(), epoch).otherwise(append)
    renamed = [F.col(name).alias(WIRE_TO_LOG[name]) for name in WIRE_FIELDS if name != "timestamp"]
    return timed.select(*keys, source.alias("time_source"), F.coalesce("parsed", "seconds", "appended").alias("event_time"), *renamed)
