-- uses: time_fact_without_keys, position_fact_without_keys, route_stop_dim_without_keys
-- uses: build_train_dim, build_station_dim, build_date_dim
SELECT 'time_fact' AS table_name, count(*) AS n_rows,
    count(DISTINCT (train_id, train_instance_date, stop_number, collected_at)) AS n_keys
FROM time_fact_without_keys
UNION ALL SELECT 'position_fact', count(*), count(DISTINCT (train_id, train_instance_date, stop_number, collected_at_t))
FROM position_fact_without_keys
UNION ALL SELECT 'train_dim', count(*), count(DISTINCT train_id) FROM build_train_dim
UNION ALL SELECT 'station_dim', count(*), count(DISTINCT code) FROM build_station_dim
UNION ALL SELECT 'date_dim', count(*), count(DISTINCT train_instance_date) FROM build_date_dim
UNION ALL SELECT 'route_stop_dim', count(*), count(*) FROM route_stop_dim_without_keys
