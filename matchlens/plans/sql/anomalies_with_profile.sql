WITH anomalies AS (SELECT *, row_number() OVER () AS row_no FROM ${anomaly_table_rebuild})
SELECT event_id, event_time, anomalies.player_id, anomaly_type,
       CASE is_deleted WHEN true THEN 'deleted' WHEN false THEN 'active' ELSE 'unknown' END AS profile_state,
       change_id,
       CASE WHEN NOT is_deleted THEN nickname END AS nickname,
       CASE WHEN NOT is_deleted THEN home_region END AS home_region,
       CASE WHEN NOT is_deleted THEN rank_tier END AS rank_tier,
       CASE WHEN NOT is_deleted THEN device_id END AS device_id
FROM anomalies
LEFT JOIN profile_changes AS changes ON changes.player_id = anomalies.player_id AND changed_at <= event_time
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY changed_at DESC, change_id DESC) = 1
