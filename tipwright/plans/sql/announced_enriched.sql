-- uses: announced_parsed_entries, latest_lookups
SELECT e.report_id, e.pos, e.source_bucket, e.source_key, e.priority_level, e.mobile_phone,
  e.report_number, e.esp, e.imei, e.email, e.raw_ip_entry, e.ip_address, e.ip_type, e.port,
  e.timestamp_utc, e.timestamp_pkt,
  l.org AS hosting_company, l.org AS asn_org, l.hostname, l.country, l.region, l.city
FROM announced_parsed_entries e LEFT JOIN latest_lookups l ON e.ip_address = l.ip_address
