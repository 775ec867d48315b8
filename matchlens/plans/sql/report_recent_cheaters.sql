SELECT player_id, anomaly_type, severity, anomaly_reason, event_time FROM ${report_latest_anomalies}
