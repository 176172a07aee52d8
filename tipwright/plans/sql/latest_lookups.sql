SELECT ip_address, lookup_id, fetched_at, org, hostname, country, region, city
FROM (
  SELECT *, row_number() OVER (PARTITION BY ip_address ORDER BY fetched_at DESC, lookup_id DESC) AS rn
  FROM ip_lookups WHERE status = 200
) l WHERE rn = 1
