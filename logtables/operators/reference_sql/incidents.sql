-- Times are returned as UTC wall-clock timestamps without a zone, as Spark returns them.
WITH alerts AS (
  SELECT id, service, event_time, user_id, host,
         lag(event_time) OVER (PARTITION BY service ORDER BY event_time, id) AS before
    FROM log_store
   WHERE coalesce(status >= 500, false) OR coalesce(latency_ms > 2000, false)
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE before IS NULL OR event_time - before > INTERVAL 10 MINUTE)
              OVER (PARTITION BY service ORDER BY event_time, id) AS incident
    FROM alerts
)
SELECT n.service,
       min(event_time) AT TIME ZONE 'UTC' AS start_time,
       max(event_time) AT TIME ZONE 'UTC' AS end_time,
       count(*) AS alerts,
       count(DISTINCT user_id) AS users,
       count(DISTINCT host) AS hosts,
       min(c.team) AS team
  FROM numbered n LEFT JOIN (SELECT service, min(team) AS team FROM service_catalog GROUP BY service) c USING (service)
 GROUP BY n.service, incident
