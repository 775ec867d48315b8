WITH gains AS (
    SELECT event_date AS feature_date, player_id,
           greatest(max(kills) - coalesce(max(max(kills)) OVER earlier, 0), 0) AS new_kills,
           greatest(max(deaths) - coalesce(max(max(deaths)) OVER earlier, 0), 0) AS new_deaths
    FROM ${flagged_events}
    WHERE player_id IS NOT NULL AND session_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY event_date, player_id, session_id
    WINDOW earlier AS (PARTITION BY player_id, session_id ORDER BY event_date
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT feature_date, player_id,
       count(*) AS sessions,
       sum(new_kills)::BIGINT AS kills,
       sum(new_deaths)::BIGINT AS deaths,
       kills / (deaths + 1) AS kd_ratio
FROM gains
GROUP BY 1, 2
