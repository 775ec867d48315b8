WITH sessions AS (
    SELECT model_id, is_cheater, bool_or(score > cutoff) AS is_flagged, round(avg(score), 9) AS mean_score
    FROM ${scores_under_every_model}
    JOIN ${session_verdicts} USING (player_id, session_id)
    WHERE model_id IS NOT NULL
    GROUP BY model_id, is_cheater, player_id, session_id
), contests AS (
    SELECT model_id, avg((sign(cheater.mean_score - clean.mean_score) + 1) / 2) AS auc
    FROM sessions AS cheater
    JOIN sessions AS clean USING (model_id)
    WHERE cheater.is_cheater AND NOT clean.is_cheater
    GROUP BY 1
)
SELECT model_id,
       count(*) FILTER (is_flagged AND is_cheater) AS true_pos,
       count(*) FILTER (is_flagged AND NOT is_cheater) AS false_pos,
       count(*) FILTER (NOT is_flagged AND is_cheater) AS false_neg,
       count(*) FILTER (NOT is_flagged AND NOT is_cheater) AS true_neg,
       true_pos / nullif(true_pos + false_pos, 0) AS flag_precision,
       true_pos / nullif(true_pos + false_neg, 0) AS flag_recall,
       auc
FROM sessions
LEFT JOIN contests USING (model_id)
GROUP BY model_id, auc
