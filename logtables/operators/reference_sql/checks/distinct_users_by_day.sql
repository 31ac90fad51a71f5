SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, service, count(DISTINCT user_id) AS users
  FROM log_store
 GROUP BY ALL
