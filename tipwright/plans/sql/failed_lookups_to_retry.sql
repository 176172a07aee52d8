SELECT ip_address, count(*) AS attempts, max(fetched_at) AS last_attempt,
  arg_max_null(status, (fetched_at, lookup_id)) AS last_status
FROM ip_lookups GROUP BY ip_address
HAVING count(*) FILTER (WHERE status = 200) = 0
