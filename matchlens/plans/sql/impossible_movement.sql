WITH points AS (
    SELECT player_id, session_id, match_id, event_time, event_id, position_x, position_y, position_z,
           bool_or(is_alive IS FALSE) AS died,
           max(movement_speed) AS reported_speed
    FROM raw_events
    GROUP BY ALL
)
SELECT player_id, session_id, match_id, event_time, event_id,
       (epoch_us(event_time) - epoch_us(lag(event_time) OVER w)) / 1e6 AS seconds,
       sqrt((position_x - lag(position_x) OVER w) ** 2 + (position_y - lag(position_y) OVER w) ** 2
            + (position_z - lag(position_z) OVER w) ** 2) AS distance,
       distance / seconds AS implied_speed,
       reported_speed
FROM points
WHERE COLUMNS(* EXCLUDE (reported_speed)) IS NOT NULL
WINDOW w AS (PARTITION BY player_id, session_id, match_id
             ORDER BY event_time, event_id, position_x, position_y, position_z)
QUALIFY seconds >= 1 AND implied_speed > 15 AND NOT lag(died) OVER w
