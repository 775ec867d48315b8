WITH seats AS (
    SELECT DISTINCT player_id, session_id, match_id, event_time::DATE AS activity_date
    FROM raw_events
    WHERE player_id IS NOT NULL AND event_time IS NOT NULL
), cheats AS (
    SELECT player_id, match_id FROM seats JOIN ${session_verdicts} USING (player_id, session_id) WHERE is_cheater
), days AS (
    SELECT player_id, activity_date,
           bool_or(EXISTS (SELECT 1 FROM cheats
                           WHERE cheats.match_id = seats.match_id AND cheats.player_id <> seats.player_id)) AS exposed,
           bool_or(EXISTS (SELECT 1 FROM seats AS later
                           WHERE later.player_id = seats.player_id
                             AND later.activity_date - seats.activity_date BETWEEN 1 AND 3)) AS returned
    FROM seats
    GROUP BY 1, 2
)
SELECT activity_date, exposed,
       count(*) AS players,
       count(*) FILTER (returned) AS returned_players,
       returned_players / players AS return_rate
FROM days
GROUP BY 1, 2
