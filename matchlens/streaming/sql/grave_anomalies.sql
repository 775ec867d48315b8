SELECT player_id AS alert_key, event_id, event_time, match_id, anomaly_type, anomaly_reason, severity
FROM ${stream_anomaly_job}
WHERE original_accuracy > 0.90 OR original_movement_speed > 20
