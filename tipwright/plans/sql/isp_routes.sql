-- uses: isp_rows
SELECT report_id, priority_level, report_number, esp, ip_address, timestamp_pkt, hosting_company
FROM (
  SELECT *, row_number() OVER (PARTITION BY report_id, ip_address, timestamp_pkt
    ORDER BY priority_level ASC NULLS LAST, report_number ASC NULLS LAST, esp ASC NULLS LAST,
             hosting_company ASC NULLS LAST) AS rn
  FROM isp_rows
) r WHERE rn = 1
