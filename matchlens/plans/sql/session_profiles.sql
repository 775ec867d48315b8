SELECT *
FROM (
    SELECT player_id, session_id,
           median(accuracy) AS accuracy,
           median(reaction_time_ms::DOUBLE) AS reaction_time_ms,
           median(movement_speed) AS movement_speed,
           median(headshot_ratio) AS headshot_ratio,
           median(view_angle_change) AS view_angle_change
    FROM raw_events
    GROUP BY 1, 2
)
WHERE COLUMNS(*) IS NOT NULL
