SELECT layer, table_name, column_count, count(stored.table_name) AS row_count, count(DISTINCT event_date) AS day_count
FROM (VALUES ('bronze', 'raw_events', 30), ('silver', 'anomaly_events', 13), ('silver', 'player_features_daily', 20))
     AS declared(layer, table_name, column_count)
LEFT JOIN ${core_table_rows} AS stored USING (table_name)
GROUP BY 1, 2, 3
