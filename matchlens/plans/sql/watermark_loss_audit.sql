WITH marked AS (
    SELECT *,
           max(event_time) FILTER (event_time <= event_received + INTERVAL 5 MINUTE) OVER (
               ORDER BY epoch_us(event_received) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM ${flagged_events}
    WHERE event_time IS NOT NULL
)
SELECT delay_minutes, event_received::DATE AS received_date,
       count(*) AS events,
       count(*) FILTER (event_time < mark - to_minutes(delay_minutes)) AS dropped_events,
       count(*) FILTER (event_time < mark - to_minutes(delay_minutes) AND is_anomaly) AS dropped_anomalies
FROM (SELECT *, unnest([1, 5, 15, 60, 1440]) AS delay_minutes FROM marked)
GROUP BY 1, 2
