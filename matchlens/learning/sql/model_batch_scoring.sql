SELECT model_id, event_time::DATE AS feature_date, player_id,
       count(*) AS events,
       count(*) FILTER (score > cutoff) AS flagged_events,
       avg(score) AS avg_score,
       max(score) AS max_score
FROM ${scores_under_every_model}
WHERE event_time IS NOT NULL AND model_id IS NOT NULL
GROUP BY 1, 2, 3
