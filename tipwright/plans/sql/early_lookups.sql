SELECT ip_address, org, hostname, country, region, city
FROM (
  SELECT *, row_number() OVER (PARTITION BY ip_address ORDER BY fetched_at DESC, lookup_id DESC) AS rn
  FROM ip_lookups WHERE status = 200 AND fetched_at < TIMESTAMP '2025-01-01 00:00:00'
) l WHERE rn = 1
