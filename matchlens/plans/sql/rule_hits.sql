SELECT events.*, rule_set, rule_id, rule_rank, anomaly_type, metric,
       CASE metric WHEN 'accuracy' THEN accuracy
                   WHEN 'reaction_time_ms' THEN reaction_time_ms
                   WHEN 'movement_speed' THEN movement_speed
                   WHEN 'headshot_ratio' THEN headshot_ratio
                   WHEN 'view_angle_change' THEN view_angle_change END AS metric_value
FROM (SELECT *, row_number() OVER () AS row_no FROM raw_events) AS events
JOIN detection_rules ON is_enabled
WHERE (comparator = '>' AND metric_value > threshold) OR (comparator = '<' AND metric_value < threshold)
