SELECT *, row_number() OVER (PARTITION BY player_id, metric ORDER BY event_time, event_id, metric_value) AS reading_no
FROM (SELECT DISTINCT player_id, metric, event_time, event_id, metric_value FROM ${metric_readings})
WHERE player_id IS NOT NULL AND event_time IS NOT NULL AND event_id IS NOT NULL
