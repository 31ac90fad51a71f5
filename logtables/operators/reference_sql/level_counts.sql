-- Times are returned as UTC wall-clock timestamps without a zone, as Spark returns them.
SELECT "log_level",
       "count"
  FROM (
  SELECT level AS log_level, count(*) AS count
    FROM log_store
   GROUP BY level
   ORDER BY count DESC, log_level ASC NULLS LAST
  ) AS result
 ORDER BY count DESC, log_level ASC NULLS LAST
