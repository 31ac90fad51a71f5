-- Times are returned as UTC wall-clock timestamps without a zone, as Spark returns them.
SELECT "source",
       "batch_id",
       "id",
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
  SELECT 'store' AS source, CAST(0 AS BIGINT) AS batch_id, id, event_time, level, service, path, status, latency_ms,
         msg, user_id, host, ip, request_id, session_id
    FROM log_store
  ) AS result
