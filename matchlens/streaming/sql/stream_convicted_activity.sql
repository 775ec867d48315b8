SELECT msg_partition, msg_offset, broker_time, player_id, convicted_at, event_id, match_id, is_anomalous
FROM ${flagged_messages}
JOIN (
    SELECT player_id, min(reviewed_at) AS convicted_at FROM ${session_verdicts} WHERE is_cheater GROUP BY 1
) USING (player_id)
WHERE broker_time > convicted_at
