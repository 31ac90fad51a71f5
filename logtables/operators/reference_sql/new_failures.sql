-- Times are returned as UTC wall-clock timestamps without a zone, as Spark returns them.
SELECT service,
       regexp_replace(split_part(msg, chr(10), 1), '[0-9]+', '#', 'g') AS failure,
       min(event_time) AT TIME ZONE 'UTC' AS first_time,
       max(event_time) AT TIME ZONE 'UTC' AS last_time,
       first(id ORDER BY event_time, id) AS first_id,
       count(*) AS requests,
       count(DISTINCT host) AS hosts
  FROM log_store
 WHERE status >= 500 AND msg IS NOT NULL
 GROUP BY ALL
