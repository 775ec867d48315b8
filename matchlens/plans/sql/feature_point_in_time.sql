SELECT request_id, requests.player_id, requested_at,
       feature_date, total_events, total_anomalies, kd_ratio, avg_accuracy, risk_score
FROM feature_requests AS requests
LEFT JOIN ${player_days_at_midnight} AS days
       ON days.player_id = requests.player_id AND requested_at::DATE - feature_date BETWEEN 1 AND 7
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY feature_date DESC) = 1
