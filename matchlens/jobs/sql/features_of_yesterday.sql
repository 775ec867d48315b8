WITH source_events AS (
    SELECT *
    FROM raw_events
    WHERE event_received <= TIMESTAMPTZ '2025-03-15 00:30:00+00' AND event_time::DATE = DATE '2025-03-14'
)
SELECT * FROM ${features_of_events}
