WITH judged AS (
    SELECT *, event_received < TIMESTAMPTZ '2025-03-08' AS is_old
    FROM raw_events LEFT JOIN ${session_verdicts} USING (player_id, session_id)
), fated AS (
    SELECT *, coalesce(is_cheater OR match_id IN (SELECT match_id FROM judged WHERE is_cheater), false) AS is_held
    FROM judged
)
SELECT event_time::DATE AS event_date,
       count(*) FILTER (NOT is_old) AS recent_rows,
       count(*) FILTER (is_old AND is_held) AS held_rows,
       count(*) FILTER (is_old AND NOT is_held) AS archived_rows
FROM fated
GROUP BY 1
