"""From raw input to normalized logs: decode topic payloads, clean history documents, parse event
times, rename to the stored snake_case names, and keep what normalization drops in view.

Each function works on batch and streaming DataFrames alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from logtables.functions.payloads import (
    is_json_object,
    json_fields_as_text,
    json_object,
    may_have_type_errors,
    texts_as_written,
    wire_type_errors,
)
from logtables.functions.times import parse_event_time
from logtables.schemas import LOG_COLUMNS, WIRE, WIRE_FIELDS, WIRE_TO_LOG

# Identity of a topic record.
RECORD_KEY = ("partition", "offset")
# Identity of a history document once cleaned.
DOCUMENT_KEY = ("doc_id",)


def _rows_where(df: DataFrame, columns: Sequence[Column], keep) -> DataFrame:
    """``df.select(*columns)`` keeping the rows where ``keep(row)`` holds, in one operator.

    Each row becomes a list of itself or an empty list and is expanded.  A separate filter on a
    column computed from the payload would be pushed below the projection (and below any
    repartition before it) with the JSON parse inlined, so payloads that pass would be parsed
    twice: worth avoiding when most rows pass.
    """
    return df.select(F.inline(F.filter(F.array(F.struct(*columns)), keep)))


def _payload(value: str = "value") -> Column:
    """The record payload as UTF-8 text."""
    return F.col(value).cast("string")


def parse_json_logs(
    records: DataFrame, keys: Sequence[str] = RECORD_KEY, carry: Sequence[str] = ()
) -> DataFrame:
    """Decode each record's JSON payload into the twelve typed wire fields.

    Parsing is permissive: a null, empty, invalid or non-object payload gives twelve nulls, a value of
    the wrong type nulls that field alone (numbers) or keeps its JSON text (strings), keys match
    case-sensitively and unknown keys are ignored.  ``keys`` and ``carry`` columns pass through.
    """
    decoded = [json_object(_payload(), WIRE).alias("wire"), texts_as_written(_payload()).alias("written")]
    written = F.when(F.col("wire").isNotNull(), F.col("written"))
    fields = [
        F.coalesce(written[f.name], F.col(f"wire.{f.name}")).alias(f.name) if f.dataType == StringType() else F.col(f"wire.{f.name}")
        for f in WIRE.fields
    ]
    return records.select(*keys, *carry, *decoded).select(*keys, *carry, *fields)


def clean_documents(documents: DataFrame, id_column: str = "_id") -> DataFrame:
    """History documents under the wire schema: storage-only fields dropped, ``_id`` kept as ``doc_id``.

    Values keep their stored text; a field stored with another type is cast without failing.
    """
    fields = []
    for field in WIRE.fields:
        if field.name in documents.columns:
            fields.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            fields.append(F.lit(None).cast(field.dataType).alias(field.name))
    return documents.select(F.col(id_column).alias("doc_id"), *fields)


def parse_document_times(documents: DataFrame) -> DataFrame:
    """Each document's time text and the event time it names (null when unusable)."""
    return documents.select(
        F.col("_id").alias("doc_id"), F.col("timestamp"), parse_event_time("timestamp").alias("event_time")
    )


def drop_untimed(logs: DataFrame) -> DataFrame:
    """Only the rows whose event time parsed; ``untimed_rejects`` keeps the others in view."""
    return logs.where(F.col("event_time").isNotNull())


def normalize_wire(wire: DataFrame, keys: Sequence[str] = (), carry: Sequence[str] = ()) -> DataFrame:
    """Wire rows to normalized logs: parse the event time, drop rows without one, rename to snake_case.

    Text is neither trimmed nor case-folded.  ``keys`` lead the output, then the twelve log columns,
    then ``carry``.
    """
    event_time = parse_event_time("timestamp").alias("event_time")
    renamed = [F.col(name).alias(WIRE_TO_LOG[name]) for name in WIRE_FIELDS if name != "timestamp"]
    columns = [F.col(c) for c in keys] + [event_time, *renamed] + [F.col(c) for c in carry]
    return _rows_where(wire, columns, lambda r: r["event_time"].isNotNull())


def normalize_logs(
    records: DataFrame, keys: Sequence[str] = RECORD_KEY, carry: Sequence[str] = ()
) -> DataFrame:
    """Topic records to timed snake_case log rows; records without a usable event time are dropped."""
    return normalize_wire(parse_json_logs(records, keys, carry), keys, carry)


def normalize_documents(documents: DataFrame) -> DataFrame:
    """History documents to timed snake_case log rows, keyed by ``doc_id``.

    There is no payload to parse here, so a plain filter drops untimed rows and lets the scan read only
    the columns that a later step uses.
    """
    wire = clean_documents(documents).withColumn("event_time", parse_event_time("timestamp"))
    renamed = [F.col(name).alias(WIRE_TO_LOG[name]) for name in WIRE_FIELDS if name != "timestamp"]
    return drop_untimed(wire.select(*DOCUMENT_KEY, "event_time", *renamed))


def untimed_rejects(records: DataFrame, keys: Sequence[str] = RECORD_KEY) -> DataFrame:
    """The records ``normalize_logs`` drops, with the reason and the time text.

    ``unparsable``: the payload is null, empty, invalid JSON or not an object.  ``missing_time``: no
    ``timestamp`` key or a null one.  ``bad_time``: a time text that names no usable instant.  Together
    with ``normalize_logs`` this covers every record exactly once.
    """
    text = _payload()
    decoded = records.select(
        *keys,
        json_object(text, "struct<timestamp:string>").getField("timestamp").alias("wire_time"),
        json_fields_as_text(text).alias("fields"),
        texts_as_written(text).alias("written"),
    )
    raw_time = F.when(F.col("fields").isNotNull(), F.coalesce(F.col("written")["timestamp"], F.col("fields")["timestamp"]))
    reason = (
        F.when(F.col("fields").isNull(), F.lit("unparsable"))
        .when(raw_time.isNull(), F.lit("missing_time"))
        .otherwise(F.lit("bad_time"))
    )
    # Few records are untimed, so here a filter pushed down to the scan is what is wanted: the cheap
    # parse of the time field alone decides, and only rejected payloads are parsed into fields.
    return decoded.where(parse_event_time("wire_time").isNull()).select(
        *keys, reason.alias("reason"), raw_time.alias("raw_time")
    )


def untimed_documents(documents: DataFrame) -> DataFrame:
    """The documents ``normalize_documents`` drops, with the reason (as in ``untimed_rejects``) and the time text."""
    untimed = parse_document_times(documents).where(F.col("event_time").isNull())
    reason = F.when(F.col("timestamp").isNull(), F.lit("missing_time")).otherwise(F.lit("bad_time"))
    return untimed.select("doc_id", reason.alias("reason"), F.col("timestamp").alias("raw_time"))


def field_type_errors(records: DataFrame, keys: Sequence[str] = RECORD_KEY) -> DataFrame:
    """One row per record and wire field whose JSON value has the wrong type, with its JSON text.

    These are the values permissive parsing silently nulls or turns into text.
    """
    objects = records.where(may_have_type_errors(_payload()) & is_json_object(_payload()))
    errors = objects.select(*keys, F.explode(wire_type_errors(_payload())).alias("error"))
    return errors.select(*keys, F.col("error.key").alias("field"), F.col("error.raw").alias("raw"))


def combine_live_and_history(live_logs: DataFrame, history_logs: DataFrame) -> DataFrame:
    """Normalized live records and normalized history documents as one log table, duplicates kept.

    ``source`` is ``live`` or ``history``; ``ref`` is ``partition:offset`` for a record and the
    document id for a document.
    """
    live = live_logs.select(
        F.lit("live").alias("source"),
        F.concat_ws(":", F.col("partition").cast("string"), F.col("offset").cast("string")).alias("ref"),
        *LOG_COLUMNS,
    )
    history = history_logs.select(F.lit("history").alias("source"), F.col("doc_id").alias("ref"), *LOG_COLUMNS)
    return live.unionByName(history)
