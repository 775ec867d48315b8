WITH features AS (
    SELECT unnest(['risk_score', 'kd_ratio', 'avg_accuracy', 'avg_headshot_ratio', 'max_movement_speed',
                   'total_anomalies']) AS feature
), scores AS (
    SELECT feature, round(score, 9) AS score, is_cheater
    FROM (SELECT * REPLACE (total_anomalies::DOUBLE AS total_anomalies) FROM ${labelled_player_days})
    UNPIVOT (score FOR feature IN (risk_score, kd_ratio, avg_accuracy, avg_headshot_ratio, max_movement_speed,
                                   total_anomalies))
), contests AS (
    SELECT feature, avg((sign(positive.score - negative.score) + 1) / 2) AS auc
    FROM scores AS positive
    JOIN scores AS negative USING (feature)
    WHERE positive.is_cheater AND NOT negative.is_cheater
    GROUP BY 1
)
SELECT feature, count(*) FILTER (is_cheater) AS positives, count(*) FILTER (NOT is_cheater) AS negatives, auc
FROM features
LEFT JOIN scores USING (feature)
LEFT JOIN contests USING (feature)
GROUP BY feature, auc
