-- uses: notification_records
SELECT message_id, record_no, channel, source, detail_type, bucket, raw_key, object_key FROM notification_records
