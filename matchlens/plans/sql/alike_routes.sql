-- Every alike pair, of which the Spark query may miss a small share.
WITH cells AS (
    SELECT DISTINCT player_id, session_id, floor(position_x / 10) AS x, floor(position_y / 10) AS y FROM raw_events
), routes AS (
    SELECT *, count(*) OVER (PARTITION BY player_id, session_id) AS size
    FROM cells
    WHERE COLUMNS(*) IS NOT NULL
    QUALIFY size >= 8
)
SELECT a.player_id AS player_a, a.session_id AS session_a, b.player_id AS player_b, b.session_id AS session_b,
       count(*)::INT AS shared_cells,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM routes AS a
JOIN routes AS b USING (x, y)
WHERE (a.player_id, a.session_id) < (b.player_id, b.session_id)
GROUP BY 1, 2, 3, 4, a.size, b.size
HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
