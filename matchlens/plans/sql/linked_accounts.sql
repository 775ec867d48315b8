WITH RECURSIVE devices AS (
    SELECT DISTINCT player_id, device_id FROM profile_changes WHERE NOT is_deleted AND device_id <> ''
), reached AS (
    SELECT player_id, player_id AS other_id FROM profile_changes
    UNION
    SELECT reached.player_id, theirs.player_id
    FROM reached
    JOIN devices AS ours ON ours.player_id = reached.other_id
    JOIN devices AS theirs USING (device_id)
)
SELECT player_id,
       min(other_id) AS group_id,
       count(*) AS group_size,
       count(*) FILTER (other_id IN (SELECT player_id FROM ${session_verdicts} WHERE is_cheater)) AS convicted_accounts
FROM reached
GROUP BY 1
