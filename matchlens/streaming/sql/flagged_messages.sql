SELECT *,
       coalesce(accuracy > 0.85 OR reaction_time_ms < 100 OR movement_speed > 15
                OR headshot_ratio > 0.6 OR view_angle_change > 90, false) AS is_anomalous
FROM ${topic_batch_read}
