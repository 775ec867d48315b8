SELECT feature_date, player_id, total_kills, total_deaths, kd_ratio, avg_accuracy, risk_score
FROM ${player_days}
ORDER BY feature_date DESC, round(risk_score, 9) DESC NULLS LAST, player_id
LIMIT 20
