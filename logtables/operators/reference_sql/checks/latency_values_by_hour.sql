SELECT to_timestamp((epoch_us(event_time) // 3600000000) * 3600) AS hour, service,
       list(latency_ms) FILTER (WHERE latency_ms IS NOT NULL) AS latencies
  FROM log_store
 GROUP BY ALL
