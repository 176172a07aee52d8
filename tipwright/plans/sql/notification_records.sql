-- uses: messages
SELECT message_id, record_no, channel, source, detail_type, bucket, raw_key,
  CASE WHEN raw_key IS NOT NULL THEN url_decode(replace(regexp_replace(raw_key, '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)', '%25\1', 'g'), '+', ' ')) END AS object_key,
  sent_at
FROM (
  SELECT message_id, sent_at, channel,
    CAST(i - 1 AS INTEGER) AS record_no, 'store' AS source, 'Object Created' AS detail_type,
    json_extract_string(envelope, '$.Records[' || (i - 1) || '].s3.bucket.name') AS bucket,
    json_extract_string(envelope, '$.Records[' || (i - 1) || '].s3.object.key') AS raw_key
  FROM (
    SELECT *, unnest(range(1, CAST(json_array_length(envelope, '$.Records') AS BIGINT) + 1)) AS i
    FROM messages WHERE json_type(envelope, '$.Records') = 'ARRAY'
  ) s
  UNION ALL
  SELECT message_id, sent_at, channel, 0 AS record_no,
    json_extract_string(envelope, '$.source') AS source,
    json_extract_string(envelope, '$."detail-type"') AS detail_type,
    json_extract_string(envelope, '$.detail.bucket.name') AS bucket,
    json_extract_string(envelope, '$.detail.object.key') AS raw_key
  FROM messages
  WHERE coalesce(json_type(envelope, '$.Records'), 'NULL') <> 'ARRAY'
    AND json_type(envelope, '$.detail') = 'OBJECT'
) r
