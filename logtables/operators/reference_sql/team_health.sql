WITH catalog AS (
  SELECT service, min(team) AS team, min(tier) AS tier
    FROM service_catalog WHERE service IS NOT NULL GROUP BY service
),
per_service AS (
  SELECT service, count(*) AS events, count(*) FILTER (WHERE status >= 500) AS errors,
         sum(latency_ms) AS latency_sum, count(latency_ms) AS latency_count, max(latency_ms) AS max_latency_ms,
         count(*) FILTER (WHERE status >= 500 OR latency_ms > 2000) AS alerts
    FROM log_store GROUP BY service
)
SELECT team, tier, count(*) AS services, CAST(sum(events) AS BIGINT) AS events, CAST(sum(errors) AS BIGINT) AS errors,
       sum(errors) / sum(events) AS error_rate,
       CASE WHEN sum(latency_count) = 0 THEN NULL ELSE sum(latency_sum) / sum(latency_count) END AS avg_latency_ms,
       max(max_latency_ms) AS max_latency_ms, CAST(sum(alerts) AS BIGINT) AS alerts
  FROM per_service JOIN catalog USING (service)
 GROUP BY team, tier
