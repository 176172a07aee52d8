SELECT message_id, sent_at, channel, envelope FROM (
  SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY sent_at) AS rn FROM arrivals
) a
WHERE rn = 1 AND coalesce(json_valid(envelope), false)
  AND json_type(CASE WHEN json_valid(envelope) THEN envelope END) = 'OBJECT'
