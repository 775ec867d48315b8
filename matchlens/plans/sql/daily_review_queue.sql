SELECT feature_date,
       (row_number() OVER (day ORDER BY round(risk_score, 9) DESC, player_id))::INT AS queue_rank,
       player_id, total_anomalies, risk_score,
       CASE WHEN count(DISTINCT round(risk_score, 9)) OVER day > 1
            THEN (risk_score - avg(risk_score) OVER day) / stddev_samp(risk_score) OVER day END AS z_score,
       count(*) OVER day AS day_players
FROM ${player_days}
WHERE player_id IS NOT NULL AND risk_score IS NOT NULL
WINDOW day AS (PARTITION BY feature_date)
QUALIFY queue_rank <= 10
