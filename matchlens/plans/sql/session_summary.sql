WITH weapons AS (
    SELECT player_id, session_id, weapon_id AS main_weapon
    FROM raw_events
    WHERE weapon_id IS NOT NULL
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY player_id, session_id ORDER BY count(*) DESC, weapon_id) = 1
)
SELECT player_id, session_id,
       min(event_time) AS started_at,
       max(event_time) AS ended_at,
       count(*) AS events,
       count(DISTINCT match_id) AS matches,
       max(kills) AS kills,
       max(deaths) AS deaths,
       avg(accuracy) AS avg_accuracy,
       main_weapon,
       count(*) FILTER (is_anomaly) AS anomalies,
       anomalies / events AS anomaly_share
FROM ${flagged_events}
LEFT JOIN weapons USING (player_id, session_id)
WHERE player_id IS NOT NULL AND session_id IS NOT NULL
GROUP BY player_id, session_id, main_weapon
