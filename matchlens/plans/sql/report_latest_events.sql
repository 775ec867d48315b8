SELECT event_id, event_time, player_id, accuracy, movement_speed, reaction_time_ms
FROM raw_events
ORDER BY event_time DESC NULLS LAST, event_id, player_id, accuracy, movement_speed, reaction_time_ms
LIMIT 10
