-- uses: enriched, legacy_rows, latest_lookups
SELECT 'result' AS origin, * FROM enriched
UNION ALL
SELECT 'legacy', split_part(r.file_key, '/', 2),
  CASE WHEN split_part(f.csv_text, chr(10), 1) LIKE '%raw_ip_entry%' THEN r.row_no - 1 END,
  r.source_bucket, r.source_key, r.priority_level, r.mobile_phone, r.report_number, r.esp, r.imei,
  r.email, r.raw_ip_entry, r.ip_address, r.ip_type, r.port, r.timestamp_utc, r.timestamp_pkt,
  coalesce(r.hosting_company, l.org), coalesce(r.asn_org, l.org), coalesce(r.hostname, l.hostname),
  coalesce(r.country, l.country), coalesce(r.region, l.region), coalesce(r.city, l.city)
FROM legacy_rows r
JOIN legacy_enriched f ON r.file_id = f.file_id
LEFT JOIN latest_lookups l ON l.ip_address = r.ip_address
  AND coalesce(r.hosting_company, r.asn_org, r.hostname, r.country, r.region, r.city) IS NULL
WHERE NOT EXISTS (
  SELECT 1 FROM enriched e WHERE e.source_bucket = r.source_bucket AND e.source_key = r.source_key)
