WITH sent AS (
    SELECT msg_partition, msg_offset, event_id,
           row(*COLUMNS(* EXCLUDE (msg_partition, msg_offset, broker_time, player_key, key_matches))) AS fields
    FROM ${topic_batch_read}
), kept AS (
    SELECT event_id, event_received, row(*COLUMNS(* EXCLUDE (event_received))) AS fields FROM raw_events
)
SELECT msg_partition, msg_offset, sent.event_id,
       CASE WHEN sent.event_id IS NULL THEN 'no_id'
            WHEN count(kept.event_id) = 0 THEN 'new'
            WHEN bool_or(sent.fields IS NOT DISTINCT FROM kept.fields) THEN 'stored'
            ELSE 'differs' END AS status,
       count(kept.event_id) AS stored_copies,
       min(event_received) AS first_received
FROM sent LEFT JOIN kept ON sent.event_id = kept.event_id
GROUP BY 1, 2, 3
