WITH totals AS (
    SELECT player_id, session_id, counter, event_time, max(total) AS new_value
    FROM raw_events UNPIVOT (total FOR counter IN (kills, deaths))
    GROUP BY ALL
)
SELECT player_id, session_id, counter, event_time,
       lag(event_time) OVER w AS previous_time,
       lag(new_value) OVER w AS previous_value,
       new_value
FROM totals
WHERE COLUMNS(*) IS NOT NULL
WINDOW w AS (PARTITION BY player_id, session_id, counter ORDER BY event_time)
QUALIFY new_value < previous_value
