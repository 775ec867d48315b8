WITH usable AS (
    SELECT * FROM ${flagged_events} WHERE is_timely AND event_id IS NOT NULL AND player_id IS NOT NULL
)
SELECT DISTINCT match_id,
       hit.player_id AS suspect_id, hit.event_id AS hit_event_id, hit.event_time AS hit_time,
       death.player_id AS victim_id, death.event_id AS death_event_id, death.event_time AS death_time
FROM usable AS hit
JOIN usable AS death USING (match_id)
WHERE hit.is_anomaly AND hit.damage_dealt > 0 AND NOT death.is_alive AND hit.team_id <> death.team_id
  AND epoch_us(death.event_time) - epoch_us(hit.event_time) BETWEEN 0 AND 5000000
