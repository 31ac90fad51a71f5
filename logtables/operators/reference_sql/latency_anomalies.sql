-- Times are returned as UTC wall-clock timestamps without a zone, as Spark returns them.
SELECT "window_start" AT TIME ZONE 'UTC' AS "window_start",
       "service",
       "latency_ms",
       "baseline_ms",
       "baseline_sd",
       "z_score"
  FROM (
  WITH minutes AS (
    SELECT to_timestamp((epoch_us(event_time) // 60000000) * 60) AS window_start, service,
           avg(latency_ms) AS latency_ms
      FROM log_store
     GROUP BY ALL
    HAVING avg(latency_ms) IS NOT NULL
  ),
  judged AS (
    SELECT window_start, service, latency_ms,
           avg(latency_ms) OVER w AS baseline_ms,
           stddev_samp(latency_ms) OVER w AS baseline_sd,
           count(latency_ms) OVER w AS history
      FROM minutes
    WINDOW w AS (PARTITION BY service ORDER BY window_start
                 RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING)
  )
  SELECT window_start, service, latency_ms, baseline_ms, baseline_sd,
         (latency_ms - baseline_ms) / baseline_sd AS z_score
    FROM judged
   WHERE history >= 10 AND baseline_sd > 0 AND latency_ms > baseline_ms + 3 * baseline_sd
  ) AS result
