WITH source_events AS (SELECT * FROM raw_events)
SELECT * FROM ${anomalies_of_events}
