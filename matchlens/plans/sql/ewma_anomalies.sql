WITH RECURSIVE readings AS MATERIALIZED (
    SELECT * FROM ${player_readings}
), smoothed AS (
    SELECT *, metric_value AS ewma FROM readings WHERE reading_no = 1
    UNION ALL
    SELECT readings.*, 0.2 * readings.metric_value + 0.8 * smoothed.ewma
    FROM smoothed
    JOIN readings USING (player_id, metric)
    WHERE readings.reading_no = smoothed.reading_no + 1
)
SELECT player_id, metric, reading_no, event_time, event_id, metric_value, ewma
FROM smoothed
WHERE CASE metric WHEN 'accuracy' THEN ewma - 0.85
                  WHEN 'reaction_time_ms' THEN 100 - ewma
                  WHEN 'movement_speed' THEN ewma - 15
                  WHEN 'headshot_ratio' THEN ewma - 0.6
                  ELSE ewma - 90 END > 1e-10
