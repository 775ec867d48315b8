SELECT * EXCLUDE (payload), CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload END::JSON AS body
FROM (SELECT *, try(decode(msg_value)) AS payload FROM telemetry_messages)
