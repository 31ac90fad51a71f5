SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date, count(*) AS rows
  FROM log_store
 GROUP BY ALL
