SELECT player_id, feature_date, total_events, total_anomalies, kd_ratio,
       avg_accuracy, avg_reaction_time_ms, avg_movement_speed, risk_score
FROM ${player_days}
WHERE player_id IS NOT NULL AND feature_date <= DATE '2025-03-14'
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY feature_date DESC) = 1
