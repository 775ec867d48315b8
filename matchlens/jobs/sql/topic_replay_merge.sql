SELECT * FROM raw_events
UNION ALL BY NAME
SELECT * EXCLUDE (msg_partition, msg_offset, broker_time, player_key, key_matches), broker_time AS event_received
FROM ${topic_batch_read}
ANTI JOIN raw_events USING (event_id)
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY broker_time, msg_partition, msg_offset) = 1
