SELECT event_id, event_time, player_id, anomaly_type, severity, anomaly_reason
FROM ${anomaly_table_rebuild}
ORDER BY event_time DESC NULLS LAST, event_id, player_id, anomaly_type, severity, anomaly_reason
LIMIT 20
