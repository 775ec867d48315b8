WITH seats AS (
    SELECT match_id, team_id, player_id, session_id,
           sum(coalesce(damage_dealt, 0)) AS dealt,
           count(*) FILTER (is_anomaly) >= 3 AS is_suspect
    FROM ${flagged_events}
    GROUP BY ALL
), teams AS (
    SELECT match_id, team_id,
           count(*) AS seats,
           count(*) FILTER (is_suspect) AS suspect_seats,
           sum(dealt)::BIGINT AS damage,
           coalesce(sum(dealt) FILTER (is_suspect), 0)::BIGINT AS suspect_damage
    FROM seats
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY 1, 2
)
SELECT own.*,
       coalesce(sum(other.suspect_seats) FILTER (other.team_id <> own.team_id), 0)::BIGINT AS opposing_suspects,
       (1 + count(*) FILTER (other.damage > own.damage))::INT AS damage_rank
FROM teams AS own
JOIN teams AS other USING (match_id)
GROUP BY ALL
