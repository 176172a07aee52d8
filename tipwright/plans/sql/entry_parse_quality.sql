-- uses: enriched
SELECT esp, count(*) AS entries, count(ip_address) AS with_ip, count(ip_type) AS with_type,
  count(port) AS with_port, count(timestamp_utc) AS with_time
FROM enriched WHERE raw_ip_entry IS NOT NULL GROUP BY esp
