SELECT events.*, model_id, deployed_at, cutoff,
       1 / (1 + exp(least(700, -intercept - coalesce(list_sum([
           term.weight * (CASE term.metric WHEN 'accuracy' THEN accuracy
                                           WHEN 'reaction_time_ms' THEN reaction_time_ms
                                           WHEN 'movement_speed' THEN movement_speed
                                           WHEN 'headshot_ratio' THEN headshot_ratio
                                           WHEN 'view_angle_change' THEN view_angle_change END - term.center)
           FOR term IN terms]), 0)))) AS score
FROM (SELECT *, row_number() OVER () AS row_no FROM raw_events) AS events
LEFT JOIN scoring_models ON true
