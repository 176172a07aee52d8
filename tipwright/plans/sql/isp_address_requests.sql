-- uses: isp_routes
SELECT hosting_company, ip_address, count(DISTINCT report_id) AS reports, count(*) AS events,
  min(timestamp_pkt) AS first_pkt, max(timestamp_pkt) AS last_pkt,
  list_sort(list_distinct(list(report_id))) AS report_ids
FROM isp_routes GROUP BY hosting_company, ip_address
