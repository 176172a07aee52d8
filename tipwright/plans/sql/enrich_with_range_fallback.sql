-- uses: parsed_entries, latest_lookups, enrich_by_ranges
SELECT e.report_id, e.pos, e.source_bucket, e.source_key, e.priority_level, e.mobile_phone,
  e.report_number, e.esp, e.imei, e.email, e.raw_ip_entry, e.ip_address, e.ip_type, e.port,
  e.timestamp_utc, e.timestamp_pkt,
  CASE WHEN l.ip_address IS NOT NULL THEN l.org ELSE r.hosting_company END AS hosting_company,
  CASE WHEN l.ip_address IS NOT NULL THEN l.org ELSE r.hosting_company END AS asn_org,
  CASE WHEN l.ip_address IS NOT NULL THEN l.hostname END AS hostname,
  CASE WHEN l.ip_address IS NOT NULL THEN l.country ELSE r.country END AS country,
  CASE WHEN l.ip_address IS NOT NULL THEN l.region ELSE r.region END AS region,
  CASE WHEN l.ip_address IS NOT NULL THEN l.city ELSE r.city END AS city,
  CASE WHEN l.ip_address IS NOT NULL THEN 'lookup' WHEN r.block_id IS NOT NULL THEN 'range' END AS attribute_source
FROM parsed_entries e
LEFT JOIN latest_lookups l ON e.ip_address = l.ip_address
LEFT JOIN enrich_by_ranges r ON e.ip_address = r.ip_address AND r.block_id IS NOT NULL
