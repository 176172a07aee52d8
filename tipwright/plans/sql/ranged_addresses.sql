-- uses: parsed_entries
SELECT ip_address,
  CAST(o[1] AS BIGINT) * 16777216 + CAST(o[2] AS BIGINT) * 65536 + CAST(o[3] AS BIGINT) * 256 + CAST(o[4] AS BIGINT) AS ip_number
FROM (
  SELECT DISTINCT ip_address, string_split(ip_address, '.') AS o
  FROM parsed_entries WHERE raw_ip_entry IS NOT NULL AND ip_address IS NOT NULL
) a
WHERE CAST(o[1] AS INTEGER) <= 255 AND CAST(o[2] AS INTEGER) <= 255
  AND CAST(o[3] AS INTEGER) <= 255 AND CAST(o[4] AS INTEGER) <= 255
