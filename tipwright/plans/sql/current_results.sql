SELECT doc_id, source_bucket, source_key, written_at,
  CASE WHEN strpos(source_key, '/') > 0
       THEN split_part(split_part(source_key, '/', 2), '.', 1) END AS report_id,
  ok AS is_object,
  coalesce(ok AND ir_type IS NOT NULL AND ir_type <> 'NULL', false) AS has_result,
  coalesce(ok AND ir_type = 'OBJECT' AND list_type IS NOT NULL
           AND list_type NOT IN ('ARRAY', 'NULL'), false) AS list_not_array,
  CASE WHEN ir_type = 'OBJECT' THEN nullif(json_extract_string(body, '$.inference_result."Priority Level of the CyberTipline Report"'), '') END AS priority_level,
  CASE WHEN ir_type = 'OBJECT' THEN nullif(json_extract_string(body, '$.inference_result."Mobile Phone Number of the Suspect in CyberTipline Report"'), '') END AS mobile_phone,
  CASE WHEN ir_type = 'OBJECT' THEN nullif(json_extract_string(body, '$.inference_result."CyberTipline Report Number"'), '') END AS report_number,
  CASE WHEN ir_type = 'OBJECT' THEN nullif(json_extract_string(body, '$.inference_result."Electronic Service Provider (ESP) of Cybertipline Report"'), '') END AS esp,
  CASE WHEN ir_type = 'OBJECT' THEN nullif(json_extract_string(body, '$.inference_result."IMEI of the Mobile of Suspect"'), '') END AS imei,
  CASE WHEN ir_type = 'OBJECT' THEN nullif(json_extract_string(body, '$.inference_result."Email Address of the Suspect in CyberTipline Report"'), '') END AS email,
  CASE WHEN list_type = 'ARRAY'
       THEN list_transform(json_extract_string(body, '$.inference_result."IP Addresses of the Suspect in CyberTipline Report"[*]'), lambda x: nullif(x, ''))
  END AS ip_entries
FROM (
  SELECT *,
    CASE WHEN ok THEN json_type(body, '$.inference_result') END AS ir_type,
    CASE WHEN ok THEN json_type(body, '$.inference_result."IP Addresses of the Suspect in CyberTipline Report"') END AS list_type
  FROM (
    SELECT *, coalesce(json_valid(body), false) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' AS ok
    FROM (
      SELECT *, row_number() OVER (PARTITION BY source_bucket, source_key
                                   ORDER BY written_at DESC, doc_id DESC) AS rn
      FROM result_docs
      WHERE source_key LIKE '%/custom\_output/%/result.json' ESCAPE '\'
    ) d WHERE rn = 1
  ) v
) p
