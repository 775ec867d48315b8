SELECT *,
       event_time::DATE AS event_date,
       coalesce(accuracy > 0.85 OR reaction_time_ms < 100 OR movement_speed > 15
                OR headshot_ratio > 0.6 OR view_angle_change > 90, false) AS is_anomaly,
       coalesce(event_time BETWEEN event_received - INTERVAL 5 MINUTE
                               AND event_received + INTERVAL 5 MINUTE, false) AS is_timely
FROM raw_events
