-- uses: notification_records
SELECT message_id, record_no, bucket, object_key,
  CASE WHEN strpos(object_key, '/') > 0 THEN split_part(object_key, '/', 2) END AS report_id
FROM notification_records
WHERE detail_type = 'Object Created' AND suffix(object_key, '_enriched.csv')
