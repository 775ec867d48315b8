SELECT player_id, session_id,
       CASE WHEN count(*) FILTER (lag < -300) > count(*) FILTER (lag > 300) THEN 'clock_ahead'
            WHEN 2 * count(*) FILTER (lag > 30 * 86400) > count(*) FILTER (lag > 300) THEN 'clock_behind'
            WHEN epoch_us(max(event_time)) - epoch_us(min(event_time)) <= 10e6 THEN 'unknown'
            WHEN 2 * (epoch_us(max(event_received)) - epoch_us(min(event_received)))
                 > epoch_us(max(event_time)) - epoch_us(min(event_time)) THEN 'clock_behind'
            ELSE 'late_upload' END AS cause,
       count(*) AS events,
       count(*) FILTER (NOT is_timely) AS untimely_events,
       count(*) FILTER (NOT is_timely AND is_anomaly) AS untimely_anomalies,
       min(lag) AS least_lag_seconds,
       max(lag) AS greatest_lag_seconds
FROM (SELECT *, (epoch_us(event_received) - epoch_us(event_time)) / 1e6 AS lag FROM ${flagged_events})
WHERE player_id IS NOT NULL AND session_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY 1, 2
HAVING 2 * untimely_events > events
