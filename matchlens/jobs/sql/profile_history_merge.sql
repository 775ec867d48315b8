SELECT load_no, player_id, valid_from, valid_to, is_current, change_id, nickname, home_region, rank_tier, device_id
FROM (
    (WITH source_changes AS (SELECT * FROM profile_changes WHERE received_at < DATE '2025-03-08')
     SELECT 1 AS load_no, * FROM ${history_of_changes})
    UNION ALL
    (WITH source_changes AS (SELECT * FROM profile_changes WHERE received_at < DATE '2025-03-13')
     SELECT 2, * FROM ${history_of_changes})
    UNION ALL
    SELECT 3, * FROM ${profile_history_scd2}
)
