SELECT run_no, event_time::DATE AS event_date,
       count(*) AS raw_rows,
       count(*) FILTER (is_anomalous) AS anomaly_rows,
       count(DISTINCT event_id) AS event_ids
FROM (SELECT *, unnest([1, 2, 3]) AS run_no FROM ${flagged_messages})
WHERE run_no > 1 OR broker_time < DATE '2025-03-17'
GROUP BY 1, 2
