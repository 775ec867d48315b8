WITH copies AS (
    SELECT *, to_json(events) AS fields
    FROM ${flagged_events} AS events
    WHERE event_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY event_id) > 1
), grouped AS (
    SELECT event_id,
           min(player_id) AS player_id,
           count(*) AS copies,
           count(*) FILTER (is_anomaly) AS anomalous_copies,
           list(fields) AS versions,
           (SELECT list(field_name) FROM ${wire_field_names}) AS declared
    FROM copies
    GROUP BY 1
)
SELECT event_id, player_id, copies, anomalous_copies,
       [name FOR name IN declared IF list_unique([(sent -> name) FOR sent IN versions]) > 1] AS differing_fields
FROM grouped
WHERE len(differing_fields) > 0
