SELECT player_id, total_kills, total_deaths, kd_ratio, avg_accuracy, risk_score
FROM ${player_days}
ORDER BY round(risk_score, 9) DESC NULLS LAST, player_id, feature_date
LIMIT 10
