WITH timed AS (
    SELECT *, [player_id] AS player, event_received::DATE > event_date AS is_late
    FROM ${flagged_events}
    WHERE event_time IS NOT NULL
)
SELECT event_date AS feature_date,
       count(DISTINCT player) AS player_days,
       count(DISTINCT player) FILTER (is_late) AS stale_player_days,
       player_days - count(DISTINCT player) FILTER (NOT is_late) AS missing_player_days,
       count(*) FILTER (is_late) AS late_events,
       count(*) FILTER (is_late AND is_anomaly) AS late_anomalies,
       max(event_received) AS last_received
FROM timed
GROUP BY 1
HAVING late_events > 0
