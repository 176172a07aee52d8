-- uses: carrier_routes
SELECT operator, count(DISTINCT mobile_clean) AS numbers, count(DISTINCT report_id) AS reports,
  count(*) AS row_count
FROM carrier_routes GROUP BY operator
