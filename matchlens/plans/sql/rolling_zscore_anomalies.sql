SELECT * EXCLUDE (reading_no),
       avg(metric_value) OVER w AS baseline_mean,
       stddev_samp(metric_value) OVER w AS baseline_sd,
       (metric_value - baseline_mean) / baseline_sd AS z_score
FROM ${player_readings}
WINDOW w AS (PARTITION BY player_id, metric ORDER BY reading_no ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER w >= 10 AND min(metric_value) OVER w < max(metric_value) OVER w AND abs(z_score) > 3
