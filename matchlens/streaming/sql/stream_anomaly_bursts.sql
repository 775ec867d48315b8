SELECT player_id,
       date_trunc('minute', event_time) - to_minutes(back) AS window_start,
       date_trunc('minute', event_time) + to_minutes(5 - back) AS window_end,
       count(DISTINCT event_id) AS anomalies,
       max(accuracy) AS max_accuracy,
       max(movement_speed) AS max_movement_speed
FROM (SELECT *, unnest(range(5)) AS back FROM ${flagged_events})
WHERE is_timely AND is_anomaly AND player_id IS NOT NULL AND event_id IS NOT NULL
GROUP BY 1, 2, 3
HAVING anomalies >= 5
