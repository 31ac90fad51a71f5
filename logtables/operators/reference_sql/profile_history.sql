-- Times are returned as UTC wall-clock timestamps without a zone, as Spark returns them.
SELECT "position",
       "field",
       "data_type",
       "rows",
       "non_null"
  FROM (
  SELECT 1 AS position, 'timestamp' AS field, 'string' AS data_type, count(*) AS rows, count("timestamp") AS non_null FROM log_documents
  UNION ALL
  SELECT 2 AS position, 'level' AS field, 'string' AS data_type, count(*) AS rows, count("level") AS non_null FROM log_documents
  UNION ALL
  SELECT 3 AS position, 'service' AS field, 'string' AS data_type, count(*) AS rows, count("service") AS non_null FROM log_documents
  UNION ALL
  SELECT 4 AS position, 'path' AS field, 'string' AS data_type, count(*) AS rows, count("path") AS non_null FROM log_documents
  UNION ALL
  SELECT 5 AS position, 'status' AS field, 'int' AS data_type, count(*) AS rows, count("status") AS non_null FROM log_documents
  UNION ALL
  SELECT 6 AS position, 'latencyMs' AS field, 'bigint' AS data_type, count(*) AS rows, count("latencyMs") AS non_null FROM log_documents
  UNION ALL
  SELECT 7 AS position, 'msg' AS field, 'string' AS data_type, count(*) AS rows, count("msg") AS non_null FROM log_documents
  UNION ALL
  SELECT 8 AS position, 'userId' AS field, 'string' AS data_type, count(*) AS rows, count("userId") AS non_null FROM log_documents
  UNION ALL
  SELECT 9 AS position, 'host' AS field, 'string' AS data_type, count(*) AS rows, count("host") AS non_null FROM log_documents
  UNION ALL
  SELECT 10 AS position, 'ip' AS field, 'string' AS data_type, count(*) AS rows, count("ip") AS non_null FROM log_documents
  UNION ALL
  SELECT 11 AS position, 'requestId' AS field, 'string' AS data_type, count(*) AS rows, count("requestId") AS non_null FROM log_documents
  UNION ALL
  SELECT 12 AS position, 'sessionId' AS field, 'string' AS data_type, count(*) AS rows, count("sessionId") AS non_null FROM log_documents
  ) AS result
 ORDER BY position
