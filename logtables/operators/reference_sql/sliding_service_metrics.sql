-- Times are returned as UTC wall-clock timestamps without a zone, as Spark returns them.
SELECT "window_start" AT TIME ZONE 'UTC' AS "window_start",
       "window_end" AT TIME ZONE 'UTC' AS "window_end",
       "service",
       "events",
       "errors",
       "latency_ms"
  FROM (
  WITH spread AS (
    SELECT l.*, to_timestamp((epoch_us(event_time) // 60000000 - k) * 60) AS window_start
      FROM log_store l, range(5) AS r(k)
  )
  SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, service,
         count(*) AS events, count(*) FILTER (WHERE status >= 500) AS errors, avg(latency_ms) AS latency_ms
    FROM spread
   GROUP BY ALL
  ) AS result
