WITH flagged AS (
    SELECT player_id, session_id, min(event_received) AS first_flagged, count(*) AS anomalies
    FROM ${flagged_events}
    WHERE is_anomaly AND player_id IS NOT NULL AND session_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT first_flagged::DATE AS flagged_date,
       count(*) AS flagged_sessions,
       count(*) FILTER (is_cheater) AS confirmed_sessions,
       count(*) FILTER (NOT is_cheater) AS cleared_sessions,
       count(*) FILTER (is_cheater IS NULL) AS waiting_sessions,
       count(*) FILTER (is_cheater IS NULL AND anomalies >= 3) AS urgent_sessions,
       avg((epoch_us(reviewed_at) - epoch_us(first_flagged)) / 3600e6) AS avg_hours_to_verdict
FROM flagged
LEFT JOIN ${session_verdicts} USING (player_id, session_id)
GROUP BY 1
