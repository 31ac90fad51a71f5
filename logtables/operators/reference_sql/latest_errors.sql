-- Times are returned as UTC wall-clock timestamps without a zone, as Spark returns them.
SELECT "service",
       "errors",
       "time" AT TIME ZONE 'UTC' AS "time"
  FROM (
  SELECT service, errors, window_start AS time
    FROM (SELECT *, row_number() OVER (PARTITION BY service ORDER BY window_start DESC, errors DESC) AS rn
            FROM metric_rows)
   WHERE rn = 1
   ORDER BY service ASC NULLS LAST
  ) AS result
 ORDER BY service ASC NULLS LAST
