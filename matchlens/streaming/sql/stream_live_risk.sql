SELECT feature_date, player_id,
       total_events::BIGINT AS total_events,
       total_anomalies::BIGINT AS total_anomalies,
       avg_accuracy, avg_reaction_time_ms, avg_movement_speed, risk_score
FROM ${player_days}
WHERE player_id IS NOT NULL
