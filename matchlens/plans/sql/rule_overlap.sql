SELECT (accuracy > 0.85) IS TRUE AS by_accuracy,
       (reaction_time_ms < 100) IS TRUE AS by_reaction,
       (movement_speed > 15) IS TRUE AS by_speed,
       (headshot_ratio > 0.6) IS TRUE AS by_headshot,
       (view_angle_change > 90) IS TRUE AS by_view,
       count(*) AS events,
       count(DISTINCT player_id) AS players,
       count(*) / (SELECT count(*) FROM raw_events) AS event_share
FROM raw_events
GROUP BY 1, 2, 3, 4, 5
