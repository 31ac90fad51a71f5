-- Times are returned as UTC wall-clock timestamps without a zone, as Spark returns them.
SELECT "service",
       "total_events"
  FROM (
  SELECT service, CAST(sum(events) AS BIGINT) AS total_events
    FROM metric_rows
   GROUP BY service
   ORDER BY service ASC NULLS LAST
  ) AS result
 ORDER BY service ASC NULLS LAST
