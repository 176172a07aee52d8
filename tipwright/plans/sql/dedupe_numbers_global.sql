-- uses: carrier_rows
SELECT report_id, priority_level, mobile_phone, report_number, esp, mobile_clean, prefix, operator, reports
FROM (
  SELECT *, row_number() OVER (PARTITION BY mobile_phone ORDER BY report_id ASC NULLS LAST,
      priority_level ASC NULLS LAST, report_number ASC NULLS LAST, esp ASC NULLS LAST) AS rn,
    count(DISTINCT report_id) OVER (PARTITION BY mobile_phone) AS reports
  FROM carrier_rows
) r WHERE rn = 1
