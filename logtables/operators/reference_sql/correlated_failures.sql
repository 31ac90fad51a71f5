WITH failing AS (
  SELECT DISTINCT service, epoch_us(event_time) // 600000000 AS slot
    FROM log_store
   WHERE status >= 500 AND service IS NOT NULL
),
windows AS (
  SELECT service, count(*) AS windows FROM failing GROUP BY service
),
pairs AS (
  SELECT a.service AS service_a, b.service AS service_b, count(*) AS shared
    FROM failing a JOIN failing b ON a.slot = b.slot AND a.service < b.service
   GROUP BY ALL
)
SELECT service_a, service_b, a.windows AS windows_a, b.windows AS windows_b, shared,
       shared / (a.windows + b.windows - shared) AS overlap
  FROM pairs
  JOIN windows a ON a.service = service_a
  JOIN windows b ON b.service = service_b
