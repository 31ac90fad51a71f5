-- Times are returned as UTC wall-clock timestamps without a zone, as Spark returns them.
WITH span AS (
  SELECT min(event_time) AS span_start, max(event_time) AS span_end FROM log_store
),
catalog AS (
  SELECT service, min(team) AS team FROM service_catalog WHERE service IS NOT NULL GROUP BY service
),
marks AS (
  SELECT service, event_time AS mark, false AS is_end FROM log_store WHERE service IN (SELECT service FROM catalog)
  UNION ALL
  SELECT service, span_end, true FROM catalog, span
),
stretches AS (
  SELECT service, mark, is_end, lag(mark) OVER (PARTITION BY service ORDER BY mark, is_end) AS before FROM marks
)
SELECT service,
       coalesce(before, span_start) AT TIME ZONE 'UTC' AS silent_from,
       mark AT TIME ZONE 'UTC' AS silent_to,
       is_end AS ongoing,
       team
  FROM stretches JOIN catalog USING (service), span
 WHERE mark - coalesce(before, span_start) > INTERVAL 10 MINUTE
