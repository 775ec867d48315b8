WITH binned AS (
    SELECT feature_date, feature, floor(round(score, 9)) AS bin
    FROM (SELECT feature_date,
                 avg_accuracy / 0.05 AS avg_accuracy,
                 avg_reaction_time_ms / 25 AS avg_reaction_time_ms,
                 avg_movement_speed,
                 avg_headshot_ratio / 0.05 AS avg_headshot_ratio,
                 total_anomalies::DOUBLE AS total_anomalies
          FROM ${player_days}
          WHERE player_id IS NOT NULL)
    UNPIVOT (score FOR feature IN (avg_accuracy, avg_reaction_time_ms, avg_movement_speed, avg_headshot_ratio,
                                   total_anomalies))
), compared AS (
    SELECT days.feature_date, feature, bin,
           count(*) FILTER (binned.feature_date = days.feature_date) AS own,
           count(*) FILTER (binned.feature_date < days.feature_date) AS earlier
    FROM (SELECT DISTINCT feature_date, feature FROM binned) AS days
    JOIN binned USING (feature)
    WHERE days.feature_date - binned.feature_date BETWEEN 0 AND 7
    GROUP BY 1, 2, 3
), sized AS (
    SELECT *, (sum(own) OVER whole)::BIGINT AS player_days, (sum(earlier) OVER whole)::BIGINT AS baseline_player_days
    FROM compared
    WINDOW whole AS (PARTITION BY feature_date, feature)
)
SELECT feature_date, feature, player_days, baseline_player_days,
       sum(abs(own / player_days - earlier / nullif(baseline_player_days, 0))) / 2 AS shifted_share
FROM sized
GROUP BY 1, 2, 3, 4
