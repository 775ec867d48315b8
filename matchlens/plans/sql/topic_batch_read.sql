-- A value is cast from its JSON text, in which a quoted number keeps its quotes and so gives null.
SELECT msg_partition, msg_offset, broker_time,
       try(decode(msg_key)) AS player_key,
       coalesce(player_key = (body ->> 'player_id'), false) AS key_matches,
       body ->> 'event_id' AS event_id,
       try_cast(regexp_extract(body ->> 'event_time', '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)$')
                AS TIMESTAMPTZ) AS event_time,
       body ->> 'player_id' AS player_id,
       body ->> 'session_id' AS session_id,
       body ->> 'match_id' AS match_id,
       body ->> 'event_type' AS event_type,
       try_cast((body -> 'position_x')::VARCHAR AS DOUBLE) AS position_x,
       try_cast((body -> 'position_y')::VARCHAR AS DOUBLE) AS position_y,
       try_cast((body -> 'position_z')::VARCHAR AS DOUBLE) AS position_z,
       try_cast((body -> 'rotation_yaw')::VARCHAR AS DOUBLE) AS rotation_yaw,
       try_cast((body -> 'rotation_pitch')::VARCHAR AS DOUBLE) AS rotation_pitch,
       try_cast(regexp_extract(body -> 'health', '^-?\d+$') AS INT) AS health,
       try_cast(regexp_extract(body -> 'ammo', '^-?\d+$') AS INT) AS ammo,
       body ->> 'weapon_id' AS weapon_id,
       try_cast(regexp_extract(body -> 'team_id', '^-?\d+$') AS INT) AS team_id,
       CASE (body -> 'is_alive')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END AS is_alive,
       try_cast(regexp_extract(body -> 'kills', '^-?\d+$') AS INT) AS kills,
       try_cast(regexp_extract(body -> 'deaths', '^-?\d+$') AS INT) AS deaths,
       try_cast(regexp_extract(body -> 'assists', '^-?\d+$') AS INT) AS assists,
       try_cast(regexp_extract(body -> 'damage_dealt', '^-?\d+$') AS INT) AS damage_dealt,
       try_cast(regexp_extract(body -> 'damage_taken', '^-?\d+$') AS INT) AS damage_taken,
       try_cast((body -> 'movement_speed')::VARCHAR AS DOUBLE) AS movement_speed,
       try_cast(regexp_extract(body -> 'reaction_time_ms', '^-?\d+$') AS INT) AS reaction_time_ms,
       try_cast((body -> 'accuracy')::VARCHAR AS DOUBLE) AS accuracy,
       try_cast((body -> 'headshot_ratio')::VARCHAR AS DOUBLE) AS headshot_ratio,
       try_cast((body -> 'view_angle_change')::VARCHAR AS DOUBLE) AS view_angle_change,
       try_cast((body -> 'distance_traveled')::VARCHAR AS DOUBLE) AS distance_traveled,
       body ->> 'client_version' AS client_version,
       body ->> 'region' AS region
FROM ${message_objects}
