-- Times are returned as UTC wall-clock timestamps without a zone, as Spark returns them.
WITH logged AS (
  SELECT to_timestamp((epoch_us(event_time) // 60000000) * 60) AS window_start, service,
         count(*) AS events, count(*) FILTER (WHERE status >= 500) AS errors
    FROM log_store
   GROUP BY ALL
),
stored AS (
  SELECT window_start, service, sum(events)::BIGINT AS events, sum(errors)::BIGINT AS errors
    FROM (SELECT DISTINCT window_start, window_end, service, events, errors, latency_ms FROM metric_rows)
   GROUP BY ALL
)
SELECT coalesce(l.window_start, s.window_start) AT TIME ZONE 'UTC' AS window_start,
       coalesce(l.service, s.service) AS service,
       l.events AS logged_events, s.events AS stored_events,
       l.errors AS logged_errors, s.errors AS stored_errors
  FROM logged l FULL JOIN stored s
    ON l.window_start = s.window_start AND l.service IS NOT DISTINCT FROM s.service
 WHERE l.events IS DISTINCT FROM s.events OR l.errors IS DISTINCT FROM s.errors
