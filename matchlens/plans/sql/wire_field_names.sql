SELECT column_name AS field_name FROM (DESCRIBE SELECT * EXCLUDE (event_received) FROM raw_events)
