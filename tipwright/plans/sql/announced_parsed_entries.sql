-- uses: announced_exploded_entries
SELECT * EXCLUDE (ts, utc),
  strftime(utc, '%Y-%m-%d %H:%M:%S') AS timestamp_utc,
  strftime(utc + INTERVAL 5 HOUR, '%Y-%m-%d %H:%M:%S') AS timestamp_pkt
FROM (
  SELECT *,
    TRY_CAST(CASE WHEN ts.y <> '' THEN ts.y || '-' || ts.m || '-' || ts.d || ' ' || ts.t END AS TIMESTAMP) AS utc
  FROM (
    SELECT *,
      nullif(regexp_extract(raw_ip_entry, '(\d{1,3}(?:\.\d{1,3}){3})', 1), '') AS ip_address,
      nullif(regexp_extract(raw_ip_entry, '\(([^)\n]*)\)', 1), '') AS ip_type,
      nullif(regexp_extract(raw_ip_entry, 'Port:[\s\x{0B}\p{Z}\x{1c}-\x{1f}\x{85}]*(\d+)', 1), '') AS port,
      regexp_extract(raw_ip_entry,
        '(\d\d)-(\d\d)-(\d{4})[\s\x{0B}\p{Z}\x{1c}-\x{1f}\x{85}]+(\d\d:\d\d:\d\d)[\s\x{0B}\p{Z}\x{1c}-\x{1f}\x{85}]*UTC',
        ['m', 'd', 'y', 't']) AS ts
    FROM announced_exploded_entries
  ) a
) b
