WITH moments AS (
    SELECT player_id, session_id, event_time, event_id, bool_or(is_anomaly) AS is_anomaly
    FROM ${flagged_events}
    GROUP BY 1, 2, 3, 4
), islands AS (
    SELECT *,
           row_number() OVER (PARTITION BY player_id, session_id ORDER BY event_time, event_id)
           - row_number() OVER (PARTITION BY player_id, session_id, is_anomaly ORDER BY event_time, event_id) AS island
    FROM moments
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT player_id, session_id,
       (row_number() OVER (PARTITION BY player_id, session_id ORDER BY island))::INT AS streak_no,
       min(event_time) AS started_at,
       max(event_time) AS ended_at,
       count(*) AS events
FROM islands
WHERE is_anomaly
GROUP BY player_id, session_id, island
HAVING count(*) >= 5
