-- uses: current_results, isp_rows
SELECT c.source_bucket, c.source_key, lower(o.operator) AS route, c.report_id, o.mobile_clean AS mobile_phone,
  NULL AS ip_address, NULL AS timestamp_pkt,
  'Mobile Phone Number of the Suspect in CyberTipline Report' AS field
FROM current_results c JOIN (
  SELECT *, CASE WHEN regexp_full_match(prefix, '30[0-9]|32[0-9]') THEN 'Mobilink'
                 WHEN regexp_full_match(prefix, '31[0-9]') THEN 'Zong'
                 WHEN regexp_full_match(prefix, '33[0-7]') THEN 'Ufone'
                 WHEN regexp_full_match(prefix, '34[0-9]') THEN 'Telenor' END AS operator
  FROM (SELECT doc_id, mobile_clean, substr(mobile_clean, 3, 3) AS prefix FROM (
    SELECT doc_id, regexp_replace(regexp_replace(replace(mobile_phone, '+', ''), '^00', ''), '^0', '92') AS mobile_clean
    FROM current_results WHERE is_object) a) b
) o ON c.doc_id = o.doc_id AND o.operator IS NOT NULL
UNION ALL
SELECT DISTINCT source_bucket, source_key, 'ptcl', report_id, NULL, ip_address, timestamp_pkt,
  'IP Addresses of the Suspect in CyberTipline Report'
FROM isp_rows
