WITH source_events AS (SELECT * FROM ${decoded_events})
SELECT * FROM ${features_of_events}
