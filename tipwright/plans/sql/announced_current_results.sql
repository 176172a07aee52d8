-- uses: current_results, result_event_records
SELECT * FROM current_results c
WHERE EXISTS (SELECT 1 FROM result_event_records a WHERE a.bucket = c.source_bucket AND a.object_key = c.source_key)
