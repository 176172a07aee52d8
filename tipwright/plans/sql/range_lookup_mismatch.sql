-- uses: latest_lookups, enrich_by_ranges
SELECT l.ip_address, l.org AS lookup_org, r.hosting_company AS block_org, r.block_id
FROM latest_lookups l JOIN enrich_by_ranges r ON l.ip_address = r.ip_address
WHERE r.block_id IS NOT NULL AND l.org IS DISTINCT FROM r.hosting_company
