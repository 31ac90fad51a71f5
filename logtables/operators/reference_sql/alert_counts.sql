-- Times are returned as UTC wall-clock timestamps without a zone, as Spark returns them.
SELECT "hour" AT TIME ZONE 'UTC' AS "hour",
       "service",
       "alerts",
       "status_alerts",
       "latency_alerts"
  FROM (
  SELECT to_timestamp((epoch_us(event_time) // 3600000000) * 3600) AS hour, service, count(*) AS alerts,
         count(*) FILTER (WHERE status >= 500) AS status_alerts,
         count(*) FILTER (WHERE latency_ms > 2000) AS latency_alerts
    FROM log_store
   WHERE status >= 500 OR latency_ms > 2000
   GROUP BY ALL
  ) AS result
