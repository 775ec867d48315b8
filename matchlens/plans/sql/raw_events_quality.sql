WITH checked AS (
    SELECT event_received::DATE AS received_date,
           event_id IS NULL AS null_event_id,
           event_time IS NULL AS null_event_time,
           player_id IS NULL AS null_player_id,
           session_id IS NULL AS null_session_id,
           match_id IS NULL AS null_match_id,
           event_type IS NULL AS null_event_type,
           (accuracy < 0 OR accuracy > 1) IS TRUE AS range_accuracy,
           (headshot_ratio < 0 OR headshot_ratio > 1) IS TRUE AS range_headshot_ratio,
           (reaction_time_ms < 0) IS TRUE AS negative_reaction_time_ms,
           (movement_speed < 0) IS TRUE AS negative_movement_speed,
           count(event_id) OVER (PARTITION BY event_id) > 1 AS repeated_event_id
    FROM raw_events
)
SELECT received_date, check_name,
       count(*) AS total_rows,
       count(*) FILTER (failed) AS failed_rows,
       failed_rows / total_rows AS failed_share
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (received_date)) INTO NAME check_name VALUE failed)
GROUP BY 1, 2
