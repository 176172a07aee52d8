-- uses: notification_records
SELECT bucket, object_key, detail_type, count(DISTINCT message_id) AS messages,
  min(sent_at) AS first_sent, max(sent_at) AS last_sent
FROM notification_records GROUP BY bucket, object_key, detail_type
HAVING count(DISTINCT message_id) >= 2
