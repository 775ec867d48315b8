SELECT * FROM ${player_days} WHERE feature_date = DATE '2025-03-10'
