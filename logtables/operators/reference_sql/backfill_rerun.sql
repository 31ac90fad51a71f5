-- Times are returned as UTC wall-clock timestamps without a zone, as Spark returns them.
SELECT "doc_id",
       "event_time" AT TIME ZONE 'UTC' AS "event_time",
       "level",
       "service",
       "path",
       "status",
       "latency_ms",
       "msg",
       "user_id",
       "host",
       "ip",
       "request_id",
       "session_id"
  FROM (
  WITH documents AS (
    SELECT _id AS doc_id, CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?)?') THEN TRY_CAST(CASE WHEN regexp_matches("timestamp", '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN "timestamp" WHEN length("timestamp") = 10 THEN "timestamp" || 'T00:00:00Z' ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ) END AS event_time,
           level, service, path, status, "latencyMs" AS latency_ms, msg, "userId" AS user_id, host, ip,
           "requestId" AS request_id, "sessionId" AS session_id
    FROM log_documents
  ),
  normalized_documents AS (
    SELECT * FROM documents WHERE event_time IS NOT NULL
  )
  SELECT doc_id, event_time, level, service, path, status, latency_ms, msg, user_id, host, ip, request_id, session_id
    FROM normalized_documents
  ) AS result
