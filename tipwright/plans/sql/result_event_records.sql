-- uses: notification_records
SELECT message_id, record_no, bucket, object_key,
  CASE WHEN strpos(object_key, '/') > 0 THEN split_part(split_part(object_key, '/', 2), '.', 1) END AS report_id
FROM notification_records
WHERE source = 'store' AND detail_type = 'Object Created' AND bucket = 'tip-extraction-output'
  AND raw_key LIKE '%/custom\_output/%/result.json' ESCAPE '\'
