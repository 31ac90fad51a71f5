WITH teams AS (SELECT service, min(team) AS team FROM service_catalog GROUP BY service)
SELECT CASE grouping_id(c.team, l.service, l.host) WHEN 0 THEN 'host' WHEN 1 THEN 'service' WHEN 3 THEN 'team' ELSE 'all' END AS level,
       c.team, l.service, l.host, count(*) AS requests, count(*) FILTER (WHERE l.status >= 500) AS errors,
       count(DISTINCT l.user_id) AS users, avg(l.latency_ms) AS mean_latency_ms
FROM log_store l LEFT JOIN teams c ON c.service = l.service
GROUP BY GROUPING SETS ((c.team, l.service, l.host), (c.team, l.service), (c.team), ())
