WITH counts AS (
    SELECT metric, client_version, metric_value, count(*) AS copies
    FROM ${metric_readings}
    WHERE client_version IS NOT NULL
    GROUP BY ALL
), sides AS (
    SELECT metric, versions.client_version, metric_value,
           sum(copies * (counts.client_version = versions.client_version)::INT) AS own,
           sum(copies * (counts.client_version <> versions.client_version)::INT) AS other
    FROM (SELECT DISTINCT metric, client_version FROM counts) AS versions
    JOIN counts USING (metric)
    GROUP BY ALL
), gaps AS (
    SELECT *, abs(sum(own) OVER up_to / sum(own) OVER w - sum(other) OVER up_to / nullif(sum(other) OVER w, 0)) AS gap
    FROM sides
    WINDOW w AS (PARTITION BY metric, client_version), up_to AS (w ORDER BY metric_value)
)
SELECT metric, client_version,
       sum(own)::BIGINT AS version_count,
       sum(other)::BIGINT AS other_count,
       sum(own * metric_value) / sum(own) AS version_mean,
       sum(other * metric_value) / nullif(sum(other), 0) AS other_mean,
       max(gap) AS ks_distance
FROM gaps
GROUP BY 1, 2
