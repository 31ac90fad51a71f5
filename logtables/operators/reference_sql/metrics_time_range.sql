-- Times are returned as UTC wall-clock timestamps without a zone, as Spark returns them.
SELECT "id",
       "window_start" AT TIME ZONE 'UTC' AS "window_start",
       "window_end" AT TIME ZONE 'UTC' AS "window_end",
       "service",
       "events",
       "errors",
       "latency_ms",
       "created_at" AT TIME ZONE 'UTC' AS "created_at"
  FROM (
  SELECT *
    FROM metric_rows
   WHERE window_start >= TIMESTAMPTZ '2026-03-05 00:00:00+00' AND window_start <= TIMESTAMPTZ '2026-03-06 00:00:00+00'
  ) AS result
