SELECT host, count(*) AS requests, count(*) FILTER (WHERE status >= 500) AS errors,
       count(*) FILTER (WHERE status >= 500) / count(*) AS error_rate
  FROM log_store
 WHERE host IS NOT NULL
 GROUP BY host
