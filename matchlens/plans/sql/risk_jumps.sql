SELECT player_id, feature_date,
       lag(feature_date) OVER w AS previous_date,
       lag(risk_score) OVER w AS previous_score,
       risk_score,
       risk_score - previous_score AS risk_rise
FROM ${player_days}
WHERE player_id IS NOT NULL AND risk_score IS NOT NULL
WINDOW w AS (PARTITION BY player_id ORDER BY feature_date)
QUALIFY risk_rise > 1
