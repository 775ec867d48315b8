SELECT event_id, event_time, event_received, player_id,
       CASE WHEN is_live THEN scored.model_id END AS model_id,
       CASE WHEN is_live THEN scored.score END AS score,
       CASE WHEN is_live THEN scored.score > cutoff END AS is_flagged
FROM (SELECT *, (deployed_at <= event_received) IS TRUE AS is_live FROM ${scores_under_every_model}) AS scored
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY is_live DESC, deployed_at DESC, scored.model_id DESC) = 1
