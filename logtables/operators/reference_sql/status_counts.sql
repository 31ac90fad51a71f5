SELECT service, status, count(*) AS count
  FROM log_store
 GROUP BY ALL
