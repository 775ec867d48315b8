SELECT event_time::DATE AS event_date, anomaly_type, severity,
       count(*) AS anomalies,
       count(DISTINCT player_id) AS players
FROM ${anomaly_table_rebuild}
GROUP BY 1, 2, 3
