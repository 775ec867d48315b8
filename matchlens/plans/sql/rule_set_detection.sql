SELECT rule_set, event_id, event_time, player_id, rule_id, anomaly_type, metric, metric_value,
       (count(*) OVER w)::INT AS rules_held
FROM ${rule_hits}
WINDOW w AS (PARTITION BY row_no, rule_set)
QUALIFY row_number() OVER (w ORDER BY rule_rank, rule_id) = 1
