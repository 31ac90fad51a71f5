-- Times are returned as UTC wall-clock timestamps without a zone, as Spark returns them.
SELECT "position",
       "name",
       "snake_name"
  FROM (
  SELECT CAST(ordinal_position AS INTEGER) AS position, column_name AS name,
         lower(regexp_replace(column_name, '([a-z])([A-Z]+)', '\1_\2', 'g')) AS snake_name
    FROM information_schema.columns
   WHERE table_name = 'log_documents'
   ORDER BY position
  ) AS result
 ORDER BY position
