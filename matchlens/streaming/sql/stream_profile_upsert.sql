SELECT player_id, change_id, changed_at, nickname, home_region, rank_tier, device_id
FROM ${last_profile_changes}
WHERE NOT is_deleted
