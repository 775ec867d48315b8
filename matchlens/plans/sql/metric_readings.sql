SELECT *
FROM (SELECT * REPLACE (reaction_time_ms::DOUBLE AS reaction_time_ms) FROM raw_events)
UNPIVOT (metric_value FOR metric IN (accuracy, reaction_time_ms, movement_speed, headshot_ratio, view_angle_change))
