-- Times are returned as UTC wall-clock timestamps without a zone, as Spark returns them.
SELECT "time" AT TIME ZONE 'UTC' AS "time",
       "service",
       "average_latency_ms"
  FROM (
  SELECT window_start AS time, service, latency_ms AS average_latency_ms
    FROM metric_rows
   ORDER BY time
  ) AS result
 ORDER BY time
