-- uses: current_results
SELECT source_bucket, source_key, report_id, priority_level, mobile_phone, report_number, esp, imei, email
FROM current_results WHERE is_object
