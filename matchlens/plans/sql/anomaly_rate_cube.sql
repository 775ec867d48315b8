SELECT grouping(region, client_version, weapon_id)::INT AS rolled_up, region, client_version, weapon_id,
       count(*) AS events,
       count(*) FILTER (is_anomaly) AS anomalies,
       anomalies / events AS anomaly_rate,
       count(DISTINCT player_id) FILTER (is_anomaly) AS flagged_players
FROM ${flagged_events}
GROUP BY CUBE (region, client_version, weapon_id)
HAVING count(*) > 0
