WITH lags AS (
    SELECT event_received::DATE AS received_date, region,
           list_sort(list((epoch_us(event_received) - epoch_us(event_time)) / 1e6)) AS lags
    FROM raw_events
    WHERE event_time IS NOT NULL
    GROUP BY 1, 2
)
SELECT received_date, region,
       len(lags) AS events,
       lags[ceil(len(lags) * 0.50)::BIGINT] AS lag_p50,
       lags[ceil(len(lags) * 0.95)::BIGINT] AS lag_p95,
       lags[ceil(len(lags) * 0.99)::BIGINT] AS lag_p99,
       lags[-1] AS lag_max,
       len([lag FOR lag IN lags IF lag > 300]) AS late_events,
       len([lag FOR lag IN lags IF lag < -300]) AS ahead_events
FROM lags
