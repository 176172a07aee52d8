-- uses: current_results
SELECT pdf_key, count(*) AS results,
  first(priority_level ORDER BY priority_level IS NULL, priority_level_sure DESC NULLS LAST, written_at DESC, doc_id DESC) AS priority_level,
  first(mobile_phone ORDER BY mobile_phone IS NULL, mobile_phone_sure DESC NULLS LAST, written_at DESC, doc_id DESC) AS mobile_phone,
  first(report_number ORDER BY report_number IS NULL, report_number_sure DESC NULLS LAST, written_at DESC, doc_id DESC) AS report_number,
  first(esp ORDER BY esp IS NULL, esp_sure DESC NULLS LAST, written_at DESC, doc_id DESC) AS esp,
  first(imei ORDER BY imei IS NULL, imei_sure DESC NULLS LAST, written_at DESC, doc_id DESC) AS imei,
  first(email ORDER BY email IS NULL, email_sure DESC NULLS LAST, written_at DESC, doc_id DESC) AS email,
  coalesce(list_sort(list_distinct(flatten(list(ip_entries) FILTER (WHERE ip_entries IS NOT NULL)))), []) AS ip_entries,
  [x FOR x IN [CASE WHEN count(DISTINCT email) > 1 THEN 'email' END, CASE WHEN count(DISTINCT esp) > 1 THEN 'esp' END, CASE WHEN count(DISTINCT imei) > 1 THEN 'imei' END, CASE WHEN count(DISTINCT mobile_phone) > 1 THEN 'mobile_phone' END, CASE WHEN count(DISTINCT priority_level) > 1 THEN 'priority_level' END, CASE WHEN count(DISTINCT report_number) > 1 THEN 'report_number' END] IF x IS NOT NULL] AS disputed_fields
FROM (
  SELECT c.*,
    CASE WHEN starts_with(c.source_key, 'extracted/') AND strpos(substr(c.source_key, 11), '.json/') > 0
         THEN substr(c.source_key, 11, strpos(substr(c.source_key, 11), '.json/') - 1) END AS pdf_key,
    CASE WHEN json_type(d.body, '$.explainability_info[0]."Priority Level of the CyberTipline Report".confidence') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
      THEN CAST(json_extract_string(d.body, '$.explainability_info[0]."Priority Level of the CyberTipline Report".confidence') AS DOUBLE) END AS priority_level_sure,
    CASE WHEN json_type(d.body, '$.explainability_info[0]."Mobile Phone Number of the Suspect in CyberTipline Report".confidence') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
      THEN CAST(json_extract_string(d.body, '$.explainability_info[0]."Mobile Phone Number of the Suspect in CyberTipline Report".confidence') AS DOUBLE) END AS mobile_phone_sure,
    CASE WHEN json_type(d.body, '$.explainability_info[0]."CyberTipline Report Number".confidence') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
      THEN CAST(json_extract_string(d.body, '$.explainability_info[0]."CyberTipline Report Number".confidence') AS DOUBLE) END AS report_number_sure,
    CASE WHEN json_type(d.body, '$.explainability_info[0]."Electronic Service Provider (ESP) of Cybertipline Report".confidence') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
      THEN CAST(json_extract_string(d.body, '$.explainability_info[0]."Electronic Service Provider (ESP) of Cybertipline Report".confidence') AS DOUBLE) END AS esp_sure,
    CASE WHEN json_type(d.body, '$.explainability_info[0]."IMEI of the Mobile of Suspect".confidence') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
      THEN CAST(json_extract_string(d.body, '$.explainability_info[0]."IMEI of the Mobile of Suspect".confidence') AS DOUBLE) END AS imei_sure,
    CASE WHEN json_type(d.body, '$.explainability_info[0]."Email Address of the Suspect in CyberTipline Report".confidence') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
      THEN CAST(json_extract_string(d.body, '$.explainability_info[0]."Email Address of the Suspect in CyberTipline Report".confidence') AS DOUBLE) END AS email_sure
  FROM current_results c JOIN result_docs d ON c.doc_id = d.doc_id
  WHERE c.is_object
) r
WHERE pdf_key IS NOT NULL GROUP BY pdf_key
