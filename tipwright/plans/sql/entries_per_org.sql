-- uses: enriched
SELECT hosting_company, count(*) AS entries, count(DISTINCT ip_address) AS addresses,
  count(DISTINCT report_id) AS reports
FROM enriched WHERE ip_address IS NOT NULL GROUP BY hosting_company
