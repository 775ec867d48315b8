WITH counted AS (
    SELECT *,
           (SELECT list(field_name) FROM ${wire_field_names}) AS declared,
           to_json(decoded) AS typed
    FROM ${topic_batch_read} AS decoded
    JOIN ${message_objects} USING (msg_partition, msg_offset)
)
SELECT msg_partition, msg_offset,
       CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
            WHEN body IS NULL THEN 'not_object'
            WHEN list_count([event_id, body ->> 'event_time', player_id, session_id, match_id, event_type]) < 6
                 THEN 'missing_field'
            WHEN event_time IS NULL THEN 'bad_time'
            WHEN list_bool_or([(body ->> name) IS NOT NULL AND (typed ->> name) IS NULL FOR name IN declared])
                 THEN 'bad_type'
            ELSE 'accepted' END AS status,
       event_id,
       octet_length(msg_value)::INT AS value_bytes
FROM counted
