SELECT feature_date, player_id,
       count(DISTINCT event_date)::INT AS active_days,
       count(DISTINCT session_id) AS total_sessions,
       count(DISTINCT match_id) AS total_matches,
       count(event_id) AS total_events,
       count(event_id) FILTER (is_anomaly) AS total_anomalies,
       avg(accuracy) AS avg_accuracy,
       avg(reaction_time_ms) AS avg_reaction_time_ms,
       avg(movement_speed) AS avg_movement_speed,
       2 * (avg_accuracy - 0.5) + (0.2 - avg_reaction_time_ms / 1000) + (avg_movement_speed - 5) / 25
           + 0.1::DOUBLE * total_anomalies AS risk_score
FROM (SELECT DISTINCT event_time::DATE AS feature_date, player_id FROM raw_events)
JOIN ${flagged_events} USING (player_id)
WHERE feature_date - event_date BETWEEN 0 AND 6
GROUP BY 1, 2
