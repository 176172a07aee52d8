-- uses: carrier_routes, isp_routes
SELECT r.route, coalesce(n, 0) AS row_count, coalesce(n, 0) > 0 AS written
FROM (VALUES ('mobilink'), ('ufone'), ('telenor'), ('zong'), ('ptcl')) r(route)
LEFT JOIN (
  SELECT lower(operator) AS route, count(*) AS n FROM carrier_routes GROUP BY 1
  UNION ALL SELECT 'ptcl', count(*) FROM isp_routes
) c USING (route)
