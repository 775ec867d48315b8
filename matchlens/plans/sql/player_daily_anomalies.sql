SELECT event_time::DATE AS feature_date, player_id,
       count(event_id) AS total_anomalies,
       count(event_id) FILTER (severity = 'critical') AS critical_count,
       count(event_id) FILTER (severity = 'high') AS high_count,
       count(event_id) FILTER (severity = 'medium') AS medium_count,
       count(DISTINCT anomaly_type)::INT AS distinct_anomaly_types,
       list_sort(list(DISTINCT anomaly_type)) AS anomaly_types
FROM ${anomaly_table_rebuild}
WHERE event_time IS NOT NULL
GROUP BY 1, 2
