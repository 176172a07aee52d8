-- uses: parsed_entries
SELECT source_bucket, source_key, pos, raw_ip_entry, ip_address, ip_type, port, timestamp_utc, timestamp_pkt
FROM parsed_entries WHERE raw_ip_entry IS NOT NULL
