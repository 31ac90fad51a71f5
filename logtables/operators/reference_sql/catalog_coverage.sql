WITH catalog AS (
  SELECT DISTINCT service AS catalog_service FROM service_catalog WHERE service IS NOT NULL
),
names AS (
  SELECT service, count(*) AS rows FROM log_store GROUP BY service
)
SELECT n.service, c.catalog_service,
       CASE WHEN n.rows IS NULL THEN 'silent'
            WHEN c.catalog_service IS NULL THEN 'unknown'
            WHEN n.service = c.catalog_service THEN 'exact'
            ELSE 'variant' END AS status,
       coalesce(n.rows, 0) AS rows
  FROM names n
  FULL OUTER JOIN catalog c ON lower(trim(n.service)) = c.catalog_service
