-- The number of rows that each load brings to each table.
SELECT 'time_fact' AS table_name, load_date, count(*) AS n_rows FROM staged_time_fact GROUP BY ALL
UNION ALL SELECT 'position_fact', load_date, count(*) FROM staged_position_fact GROUP BY ALL
UNION ALL SELECT 'train_dim', load_date, count(*) FROM staged_train_dim GROUP BY ALL
UNION ALL SELECT 'station_dim', load_date, count(*) FROM staged_station_dim GROUP BY ALL
UNION ALL SELECT 'date_dim', load_date, count(*) FROM staged_date_dim GROUP BY ALL
UNION ALL SELECT 'route_stop_dim', load_date, count(*) FROM staged_route_stop_dim GROUP BY ALL
