SELECT date_trunc('minute', event_time) AS window_start, region,
       count(*) AS events,
       count(*) FILTER (is_anomaly) AS anomalies,
       count(DISTINCT player_id) AS players,
       avg(accuracy) AS avg_accuracy
FROM ${flagged_events}
WHERE is_timely
GROUP BY 1, 2
