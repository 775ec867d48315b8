WITH spans AS (
    SELECT player_id, session_id, min(event_time) AS started_at, max(event_time) AS ended_at
    FROM ${flagged_events}
    WHERE is_timely AND session_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT own.*,
       count(*) - 1 AS overlap_count,
       count(*) FILTER (other.started_at <= own.started_at) AS open_at_start
FROM spans AS own
JOIN spans AS other USING (player_id)
WHERE other.started_at <= own.ended_at AND own.started_at <= other.ended_at
GROUP BY ALL
HAVING count(*) > 1
