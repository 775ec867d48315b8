SELECT player_id, avg_accuracy, max_movement_speed, total_anomalies, risk_score
FROM ${player_days}
ORDER BY round(risk_score, 9) DESC NULLS LAST, player_id, feature_date
LIMIT 5
