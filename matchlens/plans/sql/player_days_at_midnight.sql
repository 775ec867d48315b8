WITH source_events AS (SELECT * FROM raw_events WHERE event_received < event_time::DATE + 1)
SELECT * FROM ${features_of_events}
