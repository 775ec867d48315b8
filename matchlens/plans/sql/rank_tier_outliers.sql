WITH ranked AS (
    SELECT player_id, session_accuracy, CASE WHEN NOT is_deleted THEN rank_tier END AS rank_tier
    FROM ${session_accuracies}
    JOIN profile_changes USING (player_id)
    WHERE changed_at <= first_received
    QUALIFY row_number() OVER (PARTITION BY player_id, session_id ORDER BY changed_at DESC, change_id DESC) = 1
), players AS (
    SELECT player_id, rank_tier, count(*) AS sessions, avg(session_accuracy) AS accuracy
    FROM ranked
    WHERE rank_tier IS NOT NULL
    GROUP BY 1, 2
)
SELECT *,
       count(*) OVER tier AS tier_players,
       avg(accuracy) OVER tier AS tier_accuracy,
       (accuracy - avg(accuracy) OVER tier) / nullif(stddev_samp(round(accuracy, 12)) OVER tier, 0) AS z_score
FROM players
WINDOW tier AS (PARTITION BY rank_tier)
QUALIFY z_score > 2.5
