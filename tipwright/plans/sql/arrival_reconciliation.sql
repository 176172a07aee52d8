-- uses: current_results, result_event_records
SELECT source_bucket AS bucket, source_key AS object_key, 'unannounced' AS side
FROM current_results c
WHERE NOT EXISTS (SELECT 1 FROM result_event_records a WHERE a.bucket = c.source_bucket AND a.object_key = c.source_key)
UNION ALL
SELECT DISTINCT bucket, object_key, 'missing' AS side
FROM result_event_records a
WHERE NOT EXISTS (SELECT 1 FROM current_results c WHERE a.bucket = c.source_bucket AND a.object_key = c.source_key)
