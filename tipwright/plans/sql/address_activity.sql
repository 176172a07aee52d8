-- uses: enriched
SELECT ip_address, count(*) AS entries, count(DISTINCT report_id) AS reports,
  min(timestamp_utc) AS first_utc, max(timestamp_utc) AS last_utc, max(hosting_company) AS hosting_company
FROM enriched WHERE ip_address IS NOT NULL GROUP BY ip_address
