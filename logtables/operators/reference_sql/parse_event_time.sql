-- Times are returned as UTC wall-clock timestamps without a zone, as Spark returns them.
SELECT "doc_id",
       "timestamp",
       "event_time" AT TIME ZONE 'UTC' AS "event_time"
  FROM (
  SELECT _id AS doc_id, "timestamp", CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?)?') THEN TRY_CAST(CASE WHEN regexp_matches("timestamp", '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN "timestamp" WHEN length("timestamp") = 10 THEN "timestamp" || 'T00:00:00Z' ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ) END AS event_time
    FROM log_documents
  ) AS result
