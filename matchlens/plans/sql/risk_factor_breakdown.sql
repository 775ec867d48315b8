SELECT feature_date, player_id,
       CASE WHEN avg_accuracy <= 0.7 THEN 0 ELSE (avg_accuracy - 0.7) * 2 END AS accuracy_part,
       CASE WHEN avg_reaction_time_ms >= 150 THEN 0 ELSE (150 - avg_reaction_time_ms) / 250 END AS reaction_part,
       CASE WHEN avg_movement_speed <= 10 THEN 0 ELSE (avg_movement_speed - 10) / 25 END AS speed_part,
       total_anomalies / 10 AS anomaly_part,
       accuracy_part + reaction_part + speed_part + anomaly_part AS factor_score,
       risk_score
FROM ${player_days}
