SELECT event_received::DATE AS received_date, player_id,
       count(*) AS estimated_events,
       (sum(count(*)) OVER (PARTITION BY event_received::DATE))::BIGINT AS day_events
FROM raw_events
WHERE player_id IS NOT NULL
GROUP BY 1, 2
QUALIFY estimated_events >= 0.002 * day_events
