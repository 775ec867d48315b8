WITH RECURSIVE anomalies AS MATERIALIZED (
    SELECT player_id, event_time FROM ${flagged_events} WHERE is_timely AND is_anomaly AND player_id IS NOT NULL
), alerts AS (
    SELECT player_id, min(event_time) AS alert_time FROM anomalies GROUP BY 1
    UNION ALL
    SELECT player_id, min(event_time)
    FROM alerts
    JOIN anomalies USING (player_id)
    WHERE epoch_us(event_time) >= epoch_us(alert_time) + 60000000
    GROUP BY 1
)
SELECT player_id, alert_time, max(event_time) AS last_time, count(*) AS anomalies
FROM alerts
JOIN anomalies USING (player_id)
WHERE epoch_us(event_time) - epoch_us(alert_time) BETWEEN 0 AND 59999999
GROUP BY 1, 2
