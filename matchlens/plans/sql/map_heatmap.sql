WITH placed AS (
    SELECT floor(position_x / 10)::BIGINT AS x, floor(position_y / 10)::BIGINT AS y, is_alive, is_anomaly, player_id
    FROM ${flagged_events}
    WHERE position_x BETWEEN -1e9 AND 1e9 AND position_y BETWEEN -1e9 AND 1e9
), cells AS (
    SELECT x AS cell_x, y AS cell_y, count(*) AS events, count(*) FILTER (NOT is_alive) AS death_events,
           count(*) FILTER (is_anomaly) AS anomalies
    FROM placed
    GROUP BY 1, 2
)
SELECT cell_x, cell_y, events, death_events, anomalies,
       count(*) AS area_events,
       count(DISTINCT player_id) FILTER (is_anomaly) AS area_flagged_players,
       avg(is_anomaly::INT) AS area_rate,
       area_rate / (SELECT nullif(avg(is_anomaly::INT), 0) FROM placed) AS area_lift
FROM cells JOIN placed ON x BETWEEN cell_x - 1 AND cell_x + 1 AND y BETWEEN cell_y - 1 AND cell_y + 1
GROUP BY 1, 2, 3, 4, 5
