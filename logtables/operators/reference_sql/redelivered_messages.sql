-- Times are returned as UTC wall-clock timestamps without a zone, as Spark returns them.
SELECT "first_partition",
       "first_offset",
       "copies",
       "last_time" AT TIME ZONE 'UTC' AS "last_time"
  FROM (
  WITH objects AS (
    SELECT * FROM log_messages
     WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
  )
  SELECT arg_min("partition", ("timestamp", "partition", "offset")) AS first_partition,
         arg_min("offset", ("timestamp", "partition", "offset")) AS first_offset,
         count(*) AS copies, max("timestamp") AS last_time
    FROM objects
   GROUP BY value
  HAVING count(*) >= 2
  ) AS result
