SELECT service, CAST(extract(hour FROM event_time AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS count
  FROM log_store
 GROUP BY ALL
