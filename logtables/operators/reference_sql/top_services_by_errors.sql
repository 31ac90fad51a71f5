-- Times are returned as UTC wall-clock timestamps without a zone, as Spark returns them.
SELECT "rank",
       "service",
       "total_errors"
  FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_errors DESC, service ASC NULLS LAST) AS INTEGER) AS rank, service, total_errors
    FROM (SELECT service, CAST(sum(errors) AS BIGINT) AS total_errors FROM metric_rows GROUP BY service)
   ORDER BY rank
   LIMIT 5
  ) AS result
 ORDER BY rank
