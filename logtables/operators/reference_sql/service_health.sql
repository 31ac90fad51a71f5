SELECT service, count(*) AS events, count(*) FILTER (WHERE status >= 500) AS errors,
       count(*) FILTER (WHERE status >= 500) / count(*) AS error_rate,
       avg(latency_ms) AS avg_latency_ms, max(latency_ms) AS max_latency_ms,
       count(*) FILTER (WHERE status >= 500 OR latency_ms > 2000) AS alerts
  FROM log_store
 GROUP BY service
