-- uses: isp_rows
SELECT report_id, priority_level, report_number, esp, ip_address, timestamp_pkt, hosting_company, reports
FROM (
  SELECT *, row_number() OVER (PARTITION BY ip_address, timestamp_pkt ORDER BY report_id ASC NULLS LAST,
      priority_level ASC NULLS LAST, report_number ASC NULLS LAST, esp ASC NULLS LAST,
      hosting_company ASC NULLS LAST) AS rn,
    count(DISTINCT report_id) OVER (PARTITION BY ip_address, timestamp_pkt) AS reports
  FROM isp_rows
) r WHERE rn = 1
