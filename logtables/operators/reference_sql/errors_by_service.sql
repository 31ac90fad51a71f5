-- Times are returned as UTC wall-clock timestamps without a zone, as Spark returns them.
SELECT "service",
       "total_errors"
  FROM (
  SELECT service, CAST(sum(errors) AS BIGINT) AS total_errors
    FROM metric_rows
   GROUP BY service
   ORDER BY total_errors DESC, service ASC NULLS LAST
  ) AS result
 ORDER BY total_errors DESC, service ASC NULLS LAST
