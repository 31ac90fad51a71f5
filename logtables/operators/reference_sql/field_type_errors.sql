WITH records AS (
  SELECT "partition", "offset", "timestamp" AS append_time,
       CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
            THEN decode(value) END AS j
  FROM log_messages
)
SELECT "partition", "offset", 'timestamp' AS field, CAST(json_extract(j, '$.timestamp') AS VARCHAR) AS raw
  FROM records
 WHERE j IS NOT NULL AND json_type(j, '$.timestamp') IS NOT NULL AND json_type(j, '$.timestamp') <> 'NULL'
   AND (json_type(j, '$.timestamp') <> 'VARCHAR')
UNION ALL
SELECT "partition", "offset", 'level' AS field, CAST(json_extract(j, '$.level') AS VARCHAR) AS raw
  FROM records
 WHERE j IS NOT NULL AND json_type(j, '$.level') IS NOT NULL AND json_type(j, '$.level') <> 'NULL'
   AND (json_type(j, '$.level') <> 'VARCHAR')
UNION ALL
SELECT "partition", "offset", 'service' AS field, CAST(json_extract(j, '$.service') AS VARCHAR) AS raw
  FROM records
 WHERE j IS NOT NULL AND json_type(j, '$.service') IS NOT NULL AND json_type(j, '$.service') <> 'NULL'
   AND (json_type(j, '$.service') <> 'VARCHAR')
UNION ALL
SELECT "partition", "offset", 'path' AS field, CAST(json_extract(j, '$.path') AS VARCHAR) AS raw
  FROM records
 WHERE j IS NOT NULL AND json_type(j, '$.path') IS NOT NULL AND json_type(j, '$.path') <> 'NULL'
   AND (json_type(j, '$.path') <> 'VARCHAR')
UNION ALL
SELECT "partition", "offset", 'status' AS field, CAST(json_extract(j, '$.status') AS VARCHAR) AS raw
  FROM records
 WHERE j IS NOT NULL AND json_type(j, '$.status') IS NOT NULL AND json_type(j, '$.status') <> 'NULL'
   AND (json_type(j, '$.status') NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(CAST(json_extract(j, '$.status') AS VARCHAR) AS INTEGER) IS NULL)
UNION ALL
SELECT "partition", "offset", 'latencyMs' AS field, CAST(json_extract(j, '$.latencyMs') AS VARCHAR) AS raw
  FROM records
 WHERE j IS NOT NULL AND json_type(j, '$.latencyMs') IS NOT NULL AND json_type(j, '$.latencyMs') <> 'NULL'
   AND (json_type(j, '$.latencyMs') NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(CAST(json_extract(j, '$.latencyMs') AS VARCHAR) AS BIGINT) IS NULL)
UNION ALL
SELECT "partition", "offset", 'msg' AS field, CAST(json_extract(j, '$.msg') AS VARCHAR) AS raw
  FROM records
 WHERE j IS NOT NULL AND json_type(j, '$.msg') IS NOT NULL AND json_type(j, '$.msg') <> 'NULL'
   AND (json_type(j, '$.msg') <> 'VARCHAR')
UNION ALL
SELECT "partition", "offset", 'userId' AS field, CAST(json_extract(j, '$.userId') AS VARCHAR) AS raw
  FROM records
 WHERE j IS NOT NULL AND json_type(j, '$.userId') IS NOT NULL AND json_type(j, '$.userId') <> 'NULL'
   AND (json_type(j, '$.userId') <> 'VARCHAR')
UNION ALL
SELECT "partition", "offset", 'host' AS field, CAST(json_extract(j, '$.host') AS VARCHAR) AS raw
  FROM records
 WHERE j IS NOT NULL AND json_type(j, '$.host') IS NOT NULL AND json_type(j, '$.host') <> 'NULL'
   AND (json_type(j, '$.host') <> 'VARCHAR')
UNION ALL
SELECT "partition", "offset", 'ip' AS field, CAST(json_extract(j, '$.ip') AS VARCHAR) AS raw
  FROM records
 WHERE j IS NOT NULL AND json_type(j, '$.ip') IS NOT NULL AND json_type(j, '$.ip') <> 'NULL'
   AND (json_type(j, '$.ip') <> 'VARCHAR')
UNION ALL
SELECT "partition", "offset", 'requestId' AS field, CAST(json_extract(j, '$.requestId') AS VARCHAR) AS raw
  FROM records
 WHERE j IS NOT NULL AND json_type(j, '$.requestId') IS NOT NULL AND json_type(j, '$.requestId') <> 'NULL'
   AND (json_type(j, '$.requestId') <> 'VARCHAR')
UNION ALL
SELECT "partition", "offset", 'sessionId' AS field, CAST(json_extract(j, '$.sessionId') AS VARCHAR) AS raw
  FROM records
 WHERE j IS NOT NULL AND json_type(j, '$.sessionId') IS NOT NULL AND json_type(j, '$.sessionId') <> 'NULL'
   AND (json_type(j, '$.sessionId') <> 'VARCHAR')
