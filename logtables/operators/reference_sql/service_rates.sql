-- Times are returned as UTC wall-clock timestamps without a zone, as Spark returns them.
SELECT "id",
       "window_start" AT TIME ZONE 'UTC' AS "window_start",
       "service",
       "events",
       "errors",
       "events_per_second",
       "error_rate"
  FROM (
  SELECT id, window_start, service, events, errors,
         events / ((epoch_us(window_end) - epoch_us(window_start)) / 1e6) AS events_per_second,
         CASE WHEN events = 0 THEN NULL ELSE errors / events END AS error_rate
    FROM metric_rows
  ) AS result
