-- uses: enriched
SELECT report_id, source_bucket, source_key, priority_level, mobile_phone, report_number, esp, imei, email,
  raw_ip_entry, ip_address, ip_type, port, timestamp_utc, timestamp_pkt, hosting_company, asn_org, hostname,
  country, region, city FROM enriched
