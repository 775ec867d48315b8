WITH paused AS (
    SELECT *,
           event_time > lag(event_time) OVER (PARTITION BY player_id ORDER BY event_time) + INTERVAL 5 MINUTE AS resumes
    FROM ${flagged_events}
    WHERE is_timely AND player_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY player_id ORDER BY event_time) AS period FROM paused
)
SELECT player_id,
       min(event_time) AS started_at,
       max(event_time) AS ended_at,
       count(*) AS events,
       count(*) FILTER (is_anomaly) AS anomalies
FROM numbered
GROUP BY player_id, period
