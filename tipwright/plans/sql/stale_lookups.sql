-- uses: enriched
SELECT e.ip_address, l.last_success
FROM (SELECT DISTINCT ip_address FROM enriched WHERE ip_address IS NOT NULL) e
JOIN (SELECT ip_address, max(fetched_at) AS last_success FROM ip_lookups WHERE status = 200 GROUP BY ip_address) l
  ON e.ip_address = l.ip_address
WHERE l.last_success < TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 365 DAY
