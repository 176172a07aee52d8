-- uses: carrier_routes
SELECT operator, mobile_clean, count(DISTINCT report_id) AS report_count,
  list_sort(list_distinct(list(report_id))) AS report_ids
FROM carrier_routes GROUP BY operator, mobile_clean HAVING count(DISTINCT report_id) >= 2
