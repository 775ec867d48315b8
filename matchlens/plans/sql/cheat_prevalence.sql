WITH played AS (
    SELECT player_id, session_id, min(event_received)::DATE AS start_date, bool_or(is_anomaly) AS is_flagged
    FROM ${flagged_events}
    WHERE player_id IS NOT NULL AND session_id IS NOT NULL
    GROUP BY 1, 2
), strata AS (
    SELECT start_date, count(*) AS size, count(is_cheater) AS n, count(*) FILTER (is_cheater) AS cheaters,
           avg(is_cheater::INT) AS p, size / sum(size) OVER (PARTITION BY start_date) AS w
    FROM played LEFT JOIN ${session_verdicts} USING (player_id, session_id)
    GROUP BY start_date, is_flagged
)
SELECT start_date, sum(size)::BIGINT AS sessions, sum(n)::BIGINT AS judged, sum(cheaters)::BIGINT AS confirmed,
       CASE WHEN min(n) > 0 THEN sum(w * p) END AS estimated_share,
       CASE WHEN min(n) > 0 THEN sqrt(sum(w * w * p * (1 - p) / n)) END AS standard_error
FROM strata
GROUP BY 1
