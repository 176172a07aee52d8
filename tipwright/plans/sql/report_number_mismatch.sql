-- uses: current_results
SELECT source_bucket, source_key, report_id, report_number FROM current_results
WHERE is_object AND report_id IS DISTINCT FROM report_number
