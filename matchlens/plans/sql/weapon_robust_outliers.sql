WITH centred AS (
    SELECT event_id, event_time, player_id, weapon_id, accuracy,
           median(accuracy) OVER (PARTITION BY weapon_id) AS weapon_median
    FROM raw_events
    WHERE weapon_id IS NOT NULL AND accuracy IS NOT NULL
)
SELECT *,
       median(abs(accuracy - weapon_median)) OVER (PARTITION BY weapon_id) AS weapon_mad,
       0.6745 * (accuracy - weapon_median) / nullif(weapon_mad, 0) AS robust_z
FROM centred
QUALIFY robust_z > 3.5
