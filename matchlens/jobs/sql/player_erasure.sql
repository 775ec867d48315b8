SELECT table_name, event_date,
       count(*) FILTER (is_deleted) AS rows_removed,
       count(*) FILTER (is_deleted IS NOT TRUE) AS rows_left
FROM ${core_table_rows}
LEFT JOIN ${last_profile_changes} USING (player_id)
GROUP BY 1, 2
