WITH judged AS (
    SELECT player_id, session_id, min(event_received) AS first_received, is_cheater, cheat_type
    FROM raw_events
    JOIN ${session_verdicts} USING (player_id, session_id)
    GROUP BY ALL
)
SELECT judged.*, feature_date, total_events, total_anomalies, kd_ratio, avg_accuracy, risk_score
FROM judged
LEFT JOIN ${player_days_at_midnight} AS days
       ON days.player_id = judged.player_id AND first_received::DATE - feature_date BETWEEN 1 AND 7
QUALIFY row_number() OVER (PARTITION BY judged.player_id, session_id ORDER BY feature_date DESC) = 1
