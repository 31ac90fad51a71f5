-- Times are returned as UTC wall-clock timestamps without a zone, as Spark returns them.
SELECT "window_start" AT TIME ZONE 'UTC' AS "window_start",
       "window_end" AT TIME ZONE 'UTC' AS "window_end",
       "service",
       "events",
       "errors",
       "error_rate"
  FROM (
  SELECT window_start, window_end, service, events, errors, errors / events AS error_rate
    FROM (
      SELECT to_timestamp((epoch_us(event_time) // 600000000) * 600) AS window_start,
             to_timestamp((epoch_us(event_time) // 600000000) * 600) + INTERVAL 600 SECOND AS window_end,
             service, count(*) AS events, count(*) FILTER (WHERE status >= 500) AS errors,
             avg(latency_ms) AS latency_ms
        FROM log_store
       GROUP BY ALL
    )
   WHERE errors * 100 > events * 5
  ) AS result
