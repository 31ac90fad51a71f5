-- Times are returned as UTC wall-clock timestamps without a zone, as Spark returns them.
SELECT "window_start" AT TIME ZONE 'UTC' AS "window_start",
       "window_end" AT TIME ZONE 'UTC' AS "window_end",
       "service",
       "events",
       "errors",
       "latency_ms"
  FROM (
  SELECT to_timestamp((epoch_us(event_time) // 3600000000) * 3600) AS window_start,
         to_timestamp((epoch_us(event_time) // 3600000000) * 3600) + INTERVAL 3600 SECOND AS window_end,
         service, count(*) AS events, count(*) FILTER (WHERE status >= 500) AS errors,
         avg(latency_ms) AS latency_ms
    FROM log_store
   GROUP BY ALL
  ) AS result
