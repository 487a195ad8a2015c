SELECT 'views' AS topic, coalesce((user_id % 8 + 8) % 8, 0)::INT AS partition_no,
       row_number() OVER (PARTITION BY partition_no ORDER BY arrived_at, msg_id) - 1 AS offset_no,
       user_id::VARCHAR AS message_key, url AS message_value, arrived_at AS sent_at
FROM page_views
QUALIFY arrived_at >= min(arrived_at) OVER () + INTERVAL 24 HOUR
