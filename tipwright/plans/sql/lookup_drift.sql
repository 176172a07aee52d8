SELECT ip_address, org_count, first_org, last_org FROM (
  SELECT ip_address,
    count(DISTINCT coalesce(org, chr(0) || 'null')) AS org_count,
    arg_min_null(org, (fetched_at, lookup_id)) AS first_org,
    arg_max_null(org, (fetched_at, lookup_id)) AS last_org
  FROM ip_lookups WHERE status = 200 GROUP BY ip_address
) d WHERE org_count > 1
