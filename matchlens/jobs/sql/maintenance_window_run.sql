WITH sent AS (
    SELECT * EXCLUDE (msg_partition, msg_offset, broker_time, player_key, key_matches), broker_time AS event_received
    FROM ${topic_batch_read}
), erased AS (
    SELECT player_id FROM ${last_profile_changes} WHERE is_deleted
), stopped AS (
    FROM raw_events UNION ALL BY NAME FROM sent WHERE event_received < DATE '2025-03-17'
), compacted AS (
    FROM stopped
    WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_received, stopped) = 1
    UNION ALL
    FROM stopped
    WHERE event_id IS NULL AND list_count([UNPACK(COLUMNS(* EXCLUDE (event_received))::VARCHAR)]) > 0
), maintained AS (
    FROM compacted ANTI JOIN erased USING (player_id)
), stages AS (
    SELECT 'stopped' AS stage, * FROM stopped
    UNION ALL BY NAME SELECT unnest(['maintained', 'resumed']) AS stage, * FROM maintained
    UNION ALL BY NAME SELECT 'resumed' AS stage, * FROM sent WHERE event_received >= DATE '2025-03-17'
)
SELECT stage, event_time::DATE AS event_date,
       count(*) AS raw_rows,
       count(*) FILTER (accuracy > 0.85 OR reaction_time_ms < 100 OR movement_speed > 15
                        OR headshot_ratio > 0.6 OR view_angle_change > 90) AS anomaly_rows,
       count(DISTINCT event_id) AS event_ids,
       count(*) FILTER (player_id IN (FROM erased)) AS erased_player_rows
FROM stages
GROUP BY 1, 2
