SELECT activity_date,
       count(DISTINCT player_id) FILTER (event_date = activity_date) AS daily_players,
       count(DISTINCT player_id) AS weekly_players,
       count(DISTINCT player_id) FILTER (event_date = activity_date AND is_anomaly) AS daily_flagged,
       count(DISTINCT player_id) FILTER (is_anomaly) AS weekly_flagged
FROM (SELECT DISTINCT event_time::DATE AS activity_date FROM raw_events WHERE player_id IS NOT NULL)
JOIN ${flagged_events} ON activity_date - event_date BETWEEN 0 AND 6
GROUP BY 1
