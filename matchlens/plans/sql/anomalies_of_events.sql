-- Expects a relation named source_events.
SELECT event_id, event_time, player_id, session_id, match_id,
       CASE WHEN accuracy > 0.85 OR reaction_time_ms < 100 THEN 'aimbot'
            WHEN movement_speed > 15 THEN 'speedhack'
            WHEN headshot_ratio > 0.6 OR view_angle_change > 90 THEN 'aimbot' END AS anomaly_type,
       CASE WHEN accuracy > 0.85 THEN 'accuracy=' || accuracy
            WHEN reaction_time_ms < 100 THEN 'reaction_time=' || reaction_time_ms || 'ms'
            WHEN movement_speed > 15 THEN 'speed=' || movement_speed || 'm/s'
            WHEN headshot_ratio > 0.6 THEN 'headshot_ratio=' || headshot_ratio
            ELSE 'view_snap=' || view_angle_change || 'deg' END AS anomaly_reason,
       CASE WHEN accuracy > 0.95 OR movement_speed > 30 THEN 'critical'
            WHEN accuracy > 0.90 OR movement_speed > 20 THEN 'high'
            ELSE 'medium' END AS severity,
       accuracy AS original_accuracy,
       reaction_time_ms AS original_reaction_time_ms,
       movement_speed AS original_movement_speed,
       headshot_ratio AS original_headshot_ratio,
       view_angle_change AS original_view_angle_change
FROM source_events
WHERE anomaly_type IS NOT NULL
