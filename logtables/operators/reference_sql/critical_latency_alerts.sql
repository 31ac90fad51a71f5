-- Times are returned as UTC wall-clock timestamps without a zone, as Spark returns them.
SELECT "id",
       "event_time" AT TIME ZONE 'UTC' AS "event_time",
       "service",
       "latency_ms",
       "host",
       "request_id"
  FROM (
  SELECT id, event_time, service, latency_ms, host, request_id
    FROM log_store
   WHERE latency_ms > 2000 AND service IN (SELECT service FROM service_catalog WHERE critical)
  ) AS result
