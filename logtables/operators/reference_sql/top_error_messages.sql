SELECT service, CAST(rank AS INTEGER) AS rank, msg, count
  FROM (SELECT service, msg, count(*) AS count,
               row_number() OVER (PARTITION BY service ORDER BY count(*) DESC, msg ASC) AS rank
          FROM log_store WHERE status >= 500 AND msg IS NOT NULL GROUP BY service, msg)
 WHERE rank <= 3
