-- uses: notification_records
SELECT bucket, object_key, sent_at AS deleted_at FROM (
  SELECT *, row_number() OVER (PARTITION BY bucket, object_key
    ORDER BY sent_at DESC, message_id DESC, record_no DESC) AS rn
  FROM notification_records WHERE object_key LIKE '%/result.json'
) r WHERE rn = 1 AND detail_type = 'Object Deleted'
