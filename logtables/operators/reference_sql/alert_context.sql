SELECT a.id, a.event_time, a.service, a.status, a.latency_ms,
       m.id AS metric_id, m.window_end, m.events, m.errors, m.latency_ms AS mean_latency_ms
FROM (SELECT * FROM log_store WHERE status >= 500 OR latency_ms > 2000) a
LEFT JOIN LATERAL (
  SELECT * FROM metric_rows m
  WHERE m.service IS NOT DISTINCT FROM a.service AND m.window_end <= a.event_time
  ORDER BY m.window_end DESC, m.id DESC
  LIMIT 1
) m ON true
