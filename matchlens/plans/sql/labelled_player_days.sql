SELECT *
FROM ${player_days}
JOIN (
    SELECT event_time::DATE AS feature_date, player_id, bool_or(is_cheater) AS is_cheater
    FROM raw_events
    JOIN ${session_verdicts} USING (player_id, session_id)
    GROUP BY 1, 2
) USING (feature_date, player_id)
