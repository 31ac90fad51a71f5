-- Times are returned as UTC wall-clock timestamps without a zone, as Spark returns them.
SELECT "service",
       "rank",
       "id",
       "event_time" AT TIME ZONE 'UTC' AS "event_time",
       "latency_ms",
       "path",
       "request_id"
  FROM (
  SELECT service, CAST(rank AS INTEGER) AS rank, id, event_time, latency_ms, path, request_id
    FROM (SELECT *, row_number() OVER (PARTITION BY service ORDER BY latency_ms DESC, id ASC) AS rank
            FROM log_store WHERE latency_ms IS NOT NULL)
   WHERE rank <= 10
  ) AS result
