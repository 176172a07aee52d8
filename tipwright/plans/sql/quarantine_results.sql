-- uses: current_results
SELECT doc_id, source_bucket, source_key, reason FROM (
  SELECT *, CASE WHEN NOT is_object THEN 'invalid_json'
                 WHEN list_not_array THEN 'ip_list_not_array'
                 WHEN report_id IS NULL THEN 'no_report_id' END AS reason
  FROM current_results
) q WHERE reason IS NOT NULL
