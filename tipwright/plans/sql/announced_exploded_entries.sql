-- uses: announced_current_results
SELECT source_bucket, source_key, report_id, priority_level, mobile_phone, report_number,
  esp, imei, email,
  CASE WHEN coalesce(len(ip_entries), 0) > 0 THEN CAST(i - 1 AS INTEGER) END AS pos,
  CASE WHEN coalesce(len(ip_entries), 0) > 0 THEN ip_entries[i] END AS raw_ip_entry
FROM (
  SELECT *, unnest(range(1, greatest(coalesce(len(ip_entries), 0), 1) + 1)) AS i
  FROM announced_current_results WHERE is_object
) x
