WITH opening AS (
    SELECT *, count(*) OVER (PARTITION BY player_id, session_id) AS decisions
    FROM session_reviews
    WHERE is_cheater IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player_id, session_id ORDER BY reviewed_at, review_id) = 1
)
SELECT opening.is_cheater AS first_verdict, opening.cheat_type AS first_cheat_type,
       count(*) AS sessions,
       count(*) FILTER (decisions > 1) AS decided_again,
       count(*) FILTER (opening.is_cheater <> deciding.is_cheater) AS overturned,
       avg((epoch_us(deciding.reviewed_at) - epoch_us(opening.reviewed_at)) / 3.6e9)
           FILTER (opening.is_cheater <> deciding.is_cheater) AS avg_hours_to_overturn,
       overturned / nullif(decided_again, 0) AS overturn_rate
FROM opening
JOIN ${session_verdicts} AS deciding USING (player_id, session_id)
GROUP BY 1, 2
