-- uses: enriched
SELECT DISTINCT ip_address FROM enriched
WHERE ip_address IS NOT NULL
  AND ip_address NOT IN (SELECT ip_address FROM ip_lookups WHERE status = 200 AND ip_address IS NOT NULL)
