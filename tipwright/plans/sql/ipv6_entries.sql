-- uses: parsed_entries
SELECT source_bucket, source_key, pos, raw_ip_entry, ipv6_text FROM (
  SELECT *, list_filter(regexp_extract_all(raw_ip_entry, '[0-9A-Fa-f:]+'),
           lambda r: contains(r, '::') OR length(r) - length(replace(r, ':', '')) >= 7)[1] AS ipv6_text
  FROM parsed_entries WHERE raw_ip_entry IS NOT NULL AND ip_address IS NULL
) v WHERE ipv6_text IS NOT NULL
