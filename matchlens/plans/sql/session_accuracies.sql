SELECT player_id, session_id,
       min(event_received) AS first_received,
       avg(accuracy) FILTER (accuracy BETWEEN 0 AND 1) AS session_accuracy
FROM raw_events
WHERE player_id IS NOT NULL AND session_id IS NOT NULL
GROUP BY 1, 2
HAVING session_accuracy IS NOT NULL
