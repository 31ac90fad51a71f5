-- The CTE combined is the SQL of all live and history logs.
WITH combined AS (
@combined@
),
tidy AS (
  SELECT * REPLACE (
           nullif(translate(trim(service, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS service,
           nullif(translate(trim(level, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS level),
         CASE WHEN source = 'live' THEN CAST(split_part(ref, ':', 1) AS BIGINT) END AS part,
         CASE WHEN source = 'live' THEN CAST(split_part(ref, ':', 2) AS BIGINT) END AS place
    FROM combined
),
placed AS (
  SELECT *,
         row_number() OVER (copies ORDER BY source <> 'live', part, place, ref) AS nth,
         count(*) OVER copies AS copies
    FROM tidy
  WINDOW copies AS (PARTITION BY event_time, level, service, path, status, latency_ms, msg, user_id, host, ip, request_id, session_id)
)
SELECT source, ref, copies, event_time, level, service, path, status, latency_ms, msg, user_id, host, ip, request_id, session_id
  FROM placed
 WHERE nth = 1
