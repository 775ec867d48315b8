WITH timed AS (
    SELECT *,
           min(event_received) OVER w AS first_received,
           min(event_received) FILTER (is_anomaly) OVER w AS first_flagged
    FROM ${flagged_events}
    JOIN ${session_verdicts} USING (player_id, session_id)
    WHERE is_cheater
    WINDOW w AS (PARTITION BY player_id, session_id)
)
SELECT player_id, session_id, cheat_type, first_received, first_flagged,
       (epoch_us(first_flagged) - epoch_us(first_received)) / 1e6 AS latency_seconds,
       count(DISTINCT event_id) FILTER (first_flagged IS NULL OR event_received < first_flagged) AS events_before
FROM timed
GROUP BY ALL
