"""Schemas of the log event in its wire and stored shapes, and of the derived tables."""

from pyspark.sql import types as T

# A wire record: one JSON log object as producers send it (camelCase, time as text).
WIRE = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("service", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("latencyMs", T.LongType()),
        T.StructField("msg", T.StringType()),
        T.StructField("userId", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("ip", T.StringType()),
        T.StructField("requestId", T.StringType()),
        T.StructField("sessionId", T.StringType()),
    ]
)

WIRE_FIELDS = [f.name for f in WIRE.fields]

# Wire field name -> stored (snake_case) column name.
WIRE_TO_LOG = {
    "timestamp": "event_time",
    "level": "level",
    "service": "service",
    "path": "path",
    "status": "status",
    "latencyMs": "latency_ms",
    "msg": "msg",
    "userId": "user_id",
    "host": "host",
    "ip": "ip",
    "requestId": "request_id",
    "sessionId": "session_id",
}

# A normalized log row: event_time parsed and never null, names in snake_case.
LOG = T.StructType(
    [
        T.StructField("event_time", T.TimestampType()),
        T.StructField("level", T.StringType()),
        T.StructField("service", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("latency_ms", T.LongType()),
        T.StructField("msg", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("ip", T.StringType()),
        T.StructField("request_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
    ]
)

LOG_COLUMNS = [f.name for f in LOG.fields]

# One-minute (or any window) service metrics.
METRICS = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("service", T.StringType()),
        T.StructField("events", T.LongType()),
        T.StructField("errors", T.LongType()),
        T.StructField("latency_ms", T.DoubleType()),
    ]
)

METRIC_COLUMNS = [f.name for f in METRICS.fields]

# One alert per offending log event.
ALERT = T.StructType(
    [
        T.StructField("event_time", T.TimestampType()),
        T.StructField("alert_time", T.TimestampType()),
        T.StructField("service", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("msg", T.StringType()),
        T.StructField("request_id", T.StringType()),
        T.StructField("host", T.StringType()),
    ]
)

ALERT_COLUMNS = [f.name for f in ALERT.fields]

# A message-topic record, as a Kafka source or an export of one delivers it.
TOPIC = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Column limits of the stored raw-log table, in characters, checked in this order.
# Latency must fit a signed 32-bit integer column.
RAW_LOG_TEXT_LIMITS = [
    ("level", 20),
    ("service", 100),
    ("latency_ms", None),
    ("user_id", 100),
    ("host", 100),
    ("ip", 50),
    ("request_id", 100),
    ("session_id", 100),
]
INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

# Status at or above this value is a failed request.
ERROR_STATUS = 500
# Default latency threshold of the slow-request alert, in milliseconds.
LATENCY_THRESHOLD_MS = 2000
