WITH sides AS (
    SELECT player_id, cut.session_id, cut.first_received, other.session_accuracy,
           (other.first_received, other.session_id) AS played,
           (other.first_received, other.session_id) < (cut.first_received, cut.session_id) AS is_before
    FROM ${session_accuracies} AS cut
    JOIN ${session_accuracies} AS other USING (player_id)
), best AS (
    SELECT player_id, session_id, first_received,
           count(*) FILTER (is_before) AS sessions_before,
           count(*) FILTER (NOT is_before) AS sessions_after,
           avg(session_accuracy) FILTER (is_before) AS accuracy_before,
           avg(session_accuracy) FILTER (NOT is_before) AS accuracy_after
    FROM sides
    GROUP BY 1, 2, 3
    HAVING sessions_before >= 2 AND sessions_after >= 2
    QUALIFY row_number() OVER (
        PARTITION BY player_id
        ORDER BY round((accuracy_after - accuracy_before) / sqrt(1 / sessions_before + 1 / sessions_after), 9) DESC,
                 sessions_before) = 1
)
SELECT best.*
FROM best JOIN sides USING (player_id, session_id)
WHERE round(accuracy_after - accuracy_before, 9) > 0.1 AND NOT is_before
GROUP BY ALL
HAVING 2 * count(*) FILTER (round(session_accuracy - accuracy_before, 9) > 0.1) > count(*)
   AND arg_max(round(session_accuracy - accuracy_before, 9), played) > 0.1
