WITH counted AS (
    SELECT *, count(msg_key) OVER (PARTITION BY broker_time::DATE, msg_partition, msg_key) AS of_key
    FROM telemetry_messages
)
SELECT broker_time::DATE AS broker_date, msg_partition,
       count(*) AS messages,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       count(DISTINCT msg_key) AS distinct_keys,
       nullif(max(of_key), 0) / count(*) AS busiest_key_share
FROM counted
GROUP BY 1, 2
