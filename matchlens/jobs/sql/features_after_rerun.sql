SELECT * FROM ${player_days} WHERE feature_date IN ('2025-03-09', '2025-03-10', '2025-02-01')
UNION ALL
SELECT * FROM ${player_days_at_midnight} WHERE feature_date NOT IN ('2025-03-09', '2025-03-10', '2025-02-01')
