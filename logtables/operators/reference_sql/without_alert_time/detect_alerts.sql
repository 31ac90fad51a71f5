SELECT id, event_time, service, status, msg, request_id, host
  FROM log_store
 WHERE status >= 500 OR latency_ms > 2000
