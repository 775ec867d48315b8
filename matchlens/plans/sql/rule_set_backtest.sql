WITH judged AS (
    SELECT * FROM ${session_verdicts} SEMI JOIN raw_events USING (player_id, session_id)
), flagged AS (
    SELECT rule_set, player_id, session_id FROM ${rule_hits}
    UNION
    SELECT NULL, player_id, session_id FROM ${flagged_events} WHERE is_anomaly
), outcomes AS (
    SELECT rule_set, is_cheater FROM flagged JOIN judged USING (player_id, session_id)
    UNION ALL
    SELECT rule_set, NULL FROM detection_rules
    UNION ALL
    SELECT NULL, NULL
), counted AS (
    SELECT rule_set,
           count(*) FILTER (is_cheater) AS true_pos,
           count(*) FILTER (NOT is_cheater) AS false_pos,
           (SELECT count(*) FROM judged WHERE is_cheater) - true_pos AS false_neg,
           (SELECT count(*) FROM judged WHERE NOT is_cheater) - false_pos AS true_neg
    FROM outcomes
    GROUP BY 1
)
SELECT *,
       true_pos / nullif(true_pos + false_pos, 0) AS flag_precision,
       true_pos / nullif(true_pos + false_neg, 0) AS flag_recall
FROM counted
