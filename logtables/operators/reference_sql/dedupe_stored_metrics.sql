-- Times are returned as UTC wall-clock timestamps without a zone, as Spark returns them.
SELECT "id",
       "window_start" AT TIME ZONE 'UTC' AS "window_start",
       "window_end" AT TIME ZONE 'UTC' AS "window_end",
       "service",
       "events",
       "errors",
       "latency_ms"
  FROM (
  SELECT min(id) AS id, window_start, window_end, service, events, errors, latency_ms
    FROM metric_rows
   GROUP BY ALL
  ) AS result
