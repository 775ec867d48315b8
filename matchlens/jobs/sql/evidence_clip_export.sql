WITH happened AS (
    SELECT match_id, player_id, event_id, event_time, bool_or(accuracy > 0.95 OR movement_speed > 30) AS is_critical
    FROM raw_events
    WHERE match_id IS NOT NULL AND player_id IS NOT NULL AND event_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
), spaced AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY match_id, player_id ORDER BY event_time)
                           + INTERVAL 60 SECOND AS is_apart
    FROM happened
    WHERE is_critical
), clips AS (
    SELECT match_id, player_id AS suspect_id, min(event_time) - INTERVAL 30 SECOND AS clip_start,
           max(event_time) + INTERVAL 30 SECOND AS clip_end, count(*) AS critical_events
    FROM (SELECT *, count(*) FILTER (is_apart) OVER (PARTITION BY match_id, player_id ORDER BY event_time) AS clip_no
          FROM spaced)
    GROUP BY match_id, player_id, clip_no
)
SELECT clips.*, count(DISTINCT player_id) AS players, list(event_id ORDER BY event_time, event_id) AS event_ids
FROM clips JOIN happened ON clips.match_id = happened.match_id AND event_time BETWEEN clip_start AND clip_end
GROUP BY ALL
