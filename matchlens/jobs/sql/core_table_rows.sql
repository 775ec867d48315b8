SELECT 'raw_events' AS table_name, event_time::DATE AS event_date, player_id FROM raw_events
UNION ALL
SELECT 'anomaly_events', event_time::DATE, player_id FROM ${anomaly_table_rebuild}
UNION ALL
SELECT 'player_features_daily', feature_date, player_id FROM ${player_days}
