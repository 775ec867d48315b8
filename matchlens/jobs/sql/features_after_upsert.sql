WITH source_events AS (
    SELECT *, false AS is_new FROM raw_events
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM ${decoded_events}
), kinds AS (
    SELECT event_time::DATE AS day, player_id AS player,
           CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END AS change_kind
    FROM source_events
    GROUP BY 1, 2
)
SELECT * EXCLUDE (day, player)
FROM ${features_of_events}
JOIN kinds ON day = feature_date AND player IS NOT DISTINCT FROM player_id
