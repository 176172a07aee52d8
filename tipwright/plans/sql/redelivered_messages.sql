SELECT message_id, count(*) AS deliveries, any_value(sent_at) AS sent_at, any_value(channel) AS channel
FROM arrivals GROUP BY message_id HAVING count(*) > 1
