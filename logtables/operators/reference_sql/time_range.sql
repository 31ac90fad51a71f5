-- Times are returned as UTC wall-clock timestamps without a zone, as Spark returns them.
SELECT "id",
       "event_time" AT TIME ZONE 'UTC' AS "event_time",
       "level",
       "service",
       "path",
       "status",
       "latency_ms",
       "msg",
       "user_id",
       "host",
       "ip",
       "request_id",
       "session_id"
  FROM (
  SELECT *
    FROM log_store
   WHERE event_time >= TIMESTAMPTZ '2026-03-05 00:00:00+00' AND event_time <= TIMESTAMPTZ '2026-03-06 00:00:00+00'
  ) AS result
