-- uses: carrier_rows
SELECT report_id, priority_level, mobile_phone, report_number, esp, mobile_clean, prefix, operator
FROM (
  SELECT *, row_number() OVER (PARTITION BY report_id, mobile_phone
    ORDER BY priority_level ASC NULLS LAST, report_number ASC NULLS LAST, esp ASC NULLS LAST) AS rn
  FROM carrier_rows
) r WHERE rn = 1
