WITH RECURSIVE suspects AS (
    SELECT player_id FROM ${flagged_events} GROUP BY 1 HAVING count(*) FILTER (is_anomaly) >= 0.1 * count(*)
), links AS MATERIALIZED (
    SELECT * FROM ${teammate_pairs} WHERE player_id IN (FROM suspects) AND mate_id IN (FROM suspects)
), reached AS (
    SELECT player_id, player_id AS other_id FROM links
    UNION
    SELECT reached.player_id, links.mate_id FROM reached JOIN links ON links.player_id = reached.other_id
)
SELECT player_id,
       min(other_id) AS ring_id,
       count(*) AS ring_size,
       (SELECT count(*) FROM links WHERE links.player_id = reached.player_id) AS partners
FROM reached
GROUP BY 1
