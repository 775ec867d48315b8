WITH extremes AS (
    SELECT metric, is_cheater,
           CASE WHEN metric = 'reaction_time_ms' THEN min(metric_value) ELSE max(metric_value) END AS cut_value
    FROM ${metric_readings}
    JOIN ${session_verdicts} USING (player_id, session_id)
    GROUP BY metric, is_cheater, player_id, session_id
)
SELECT DISTINCT metric,
       dense_rank() OVER w AS cut_rank,
       cut_value,
       count(*) FILTER (is_cheater) OVER w AS cheaters_caught,
       count(*) FILTER (NOT is_cheater) OVER w AS clean_caught,
       cheaters_caught / (cheaters_caught + clean_caught) AS flag_precision,
       cheaters_caught / nullif(count(*) FILTER (is_cheater) OVER (PARTITION BY metric), 0) AS flag_recall
FROM extremes
WINDOW w AS (PARTITION BY metric ORDER BY CASE WHEN metric = 'reaction_time_ms' THEN cut_value ELSE -cut_value END)
