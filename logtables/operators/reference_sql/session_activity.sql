WITH events AS (
  SELECT session_id, event_time, status,
         lag(event_time) OVER (PARTITION BY session_id ORDER BY event_time) AS previous
    FROM log_store
   WHERE session_id IS NOT NULL
),
numbered AS (
  SELECT *,
         sum(CASE WHEN previous IS NULL OR epoch_us(event_time) - epoch_us(previous) > 1800000000 THEN 1 ELSE 0 END)
           OVER (PARTITION BY session_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS session_number
    FROM events
)
SELECT session_id,
       min(event_time) AT TIME ZONE 'UTC' AS session_start,
       max(event_time) AT TIME ZONE 'UTC' AS session_end,
       count(*) AS requests,
       count(*) FILTER (WHERE status >= 500) AS errors
  FROM numbered
 GROUP BY session_id, session_number
