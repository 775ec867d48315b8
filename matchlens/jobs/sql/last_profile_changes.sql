SELECT *
FROM profile_changes
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY changed_at DESC, change_id DESC) = 1
