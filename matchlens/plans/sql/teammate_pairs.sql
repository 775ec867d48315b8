WITH seats AS (SELECT DISTINCT player_id, match_id, team_id FROM raw_events)
SELECT own.player_id, mate.player_id AS mate_id, count(DISTINCT match_id) AS matches
FROM seats AS own
JOIN seats AS mate USING (match_id, team_id)
WHERE own.player_id <> mate.player_id
GROUP BY 1, 2
