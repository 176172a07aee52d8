-- uses: enriched
SELECT count(*) AS addresses,
  count(*) FILTER (WHERE ok = 1) AS resolved,
  count(*) FILTER (WHERE ok = 0) AS failed_only,
  count(*) FILTER (WHERE ok IS NULL) AS never
FROM (SELECT DISTINCT ip_address FROM enriched WHERE ip_address IS NOT NULL) e
LEFT JOIN (SELECT ip_address, max(CASE WHEN status = 200 THEN 1 ELSE 0 END) AS ok
           FROM ip_lookups GROUP BY ip_address) l USING (ip_address)
