WITH logged AS (
  SELECT time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start, service, count(*) AS events,
         count(*) FILTER (WHERE status >= 500) AS errors, avg(latency_ms) AS latency_ms
  FROM log_store GROUP BY ALL
), stored AS (
  SELECT window_start, service, sum(events)::BIGINT AS events, sum(errors)::BIGINT AS errors,
         sum(latency_ms * events) / sum(events) FILTER (WHERE latency_ms IS NOT NULL) AS latency_ms
  FROM (SELECT DISTINCT window_start, window_end, service, events, errors, latency_ms FROM metric_rows)
  GROUP BY window_start, service
)
SELECT coalesce(l.window_start, s.window_start) AS window_start,
       coalesce(l.window_start, s.window_start) + INTERVAL 1 MINUTE AS window_end,
       CASE WHEN l.events IS NULL THEN s.service ELSE l.service END AS service,
       coalesce(l.events, s.events) AS events, coalesce(l.errors, s.errors) AS errors,
       CASE WHEN l.events IS NULL THEN s.latency_ms ELSE l.latency_ms END AS latency_ms,
       CASE WHEN l.events IS NULL THEN 'unchecked' WHEN s.events IS NULL THEN 'added'
            WHEN l.events = s.events AND l.errors = s.errors THEN 'same' ELSE 'corrected' END AS change
FROM logged l FULL JOIN stored s ON l.window_start = s.window_start AND l.service IS NOT DISTINCT FROM s.service
