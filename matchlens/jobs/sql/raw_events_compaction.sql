SELECT *
FROM raw_events
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_received, raw_events) = 1
UNION ALL
SELECT *
FROM raw_events
WHERE event_id IS NULL AND list_count([UNPACK(COLUMNS(* EXCLUDE (event_received))::VARCHAR)]) > 0
