-- uses: enriched
SELECT CAST(row_number() OVER (ORDER BY reports DESC, ip_address ASC) AS INTEGER) AS rank,
  ip_address, reports, hosting_company
FROM (
  SELECT ip_address, count(DISTINCT report_id) AS reports, max(hosting_company) AS hosting_company
  FROM enriched WHERE ip_address IS NOT NULL GROUP BY ip_address
) a
ORDER BY reports DESC, ip_address ASC LIMIT 100
