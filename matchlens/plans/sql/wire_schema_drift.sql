WITH fields AS (
    SELECT body, broker_time, declared, unnest(list_distinct(json_keys(body) || declared)) AS field_name
    FROM (SELECT *, (SELECT list(field_name) FROM ${wire_field_names}) AS declared FROM ${message_objects})
    WHERE body IS NOT NULL
)
SELECT CASE WHEN json_type(body, 'client_version') = 'VARCHAR' THEN body ->> 'client_version' END AS client_version,
       field_name,
       CASE coalesce(json_type(body, field_name), 'ABSENT')
            WHEN 'VARCHAR' THEN 'string'
            WHEN 'BIGINT' THEN 'number'
            WHEN 'UBIGINT' THEN 'number'
            WHEN 'DOUBLE' THEN 'number'
            ELSE lower(coalesce(json_type(body, field_name), 'ABSENT')) END AS json_kind,
       list_contains(declared, field_name) AS is_declared,
       count(*) AS messages,
       min(broker_time) AS first_seen,
       max(broker_time) AS last_seen
FROM fields
GROUP BY ALL
