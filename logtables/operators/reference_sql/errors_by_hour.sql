SELECT service, CAST(extract(hour FROM event_time AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS errors
  FROM log_store
 WHERE level = 'ERROR'
 GROUP BY ALL
