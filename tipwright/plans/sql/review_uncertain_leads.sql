-- uses: lead_results, current_results
SELECT *, CASE WHEN confidence > 0.83 THEN 'send' ELSE 'review' END AS decision
FROM (
  SELECT route, report_id, mobile_phone, ip_address, timestamp_pkt, max(sure) AS confidence
  FROM (
    SELECT l.*, CASE WHEN json_type(info) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(info AS DOUBLE) END AS sure
    FROM (
      SELECT l.*, json_extract(d.body, '$.explainability_info[0]."' || l.field || '".confidence') AS info
      FROM lead_results l JOIN current_results c USING (source_bucket, source_key) JOIN result_docs d ON c.doc_id = d.doc_id
    ) l
  ) s GROUP BY ALL
) g
