-- uses: exploded_entries
SELECT source_bucket, source_key, pos, raw_ip_entry FROM exploded_entries
