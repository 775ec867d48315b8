-- Expects a relation named source_events. Gives the feature table's columns but last_updated.
WITH activity AS (
    SELECT event_time::DATE AS feature_date, player_id,
           count(DISTINCT session_id)::INT AS total_sessions,
           count(DISTINCT match_id)::INT AS total_matches,
           count(event_id)::INT AS total_events,
           sum(kills)::INT AS total_kills,
           sum(deaths)::INT AS total_deaths,
           sum(assists)::INT AS total_assists,
           sum(kills) / nullif(sum(deaths) + 1, 0) AS kd_ratio,
           avg(accuracy) AS avg_accuracy,
           avg(reaction_time_ms) AS avg_reaction_time_ms,
           avg(movement_speed) AS avg_movement_speed,
           avg(headshot_ratio) AS avg_headshot_ratio,
           max(accuracy) AS max_accuracy,
           min(reaction_time_ms) AS min_reaction_time_ms,
           max(movement_speed) AS max_movement_speed
    FROM source_events
    WHERE event_time IS NOT NULL
    GROUP BY 1, 2
), flagged AS (
    SELECT event_time::DATE AS feature_date, player_id,
           count(event_id) AS anomalies,
           list_sort(list(DISTINCT anomaly_type)) AS anomaly_types
    FROM ${anomalies_of_events}
    GROUP BY 1, 2
)
SELECT activity.*,
       coalesce(anomalies, 0)::INT AS total_anomalies,
       anomaly_types,
       2 * (avg_accuracy - 0.5) + (0.2 - avg_reaction_time_ms / 1000) + (avg_movement_speed - 5) / 25
           + 0.1::DOUBLE * total_anomalies AS risk_score
FROM activity
LEFT JOIN flagged USING (feature_date, player_id)
