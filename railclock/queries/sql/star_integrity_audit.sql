WITH used AS (
    SELECT 'route_stop' AS link_name, train_stop_id::VARCHAR AS value, load_date FROM staged_time_fact
    UNION ALL SELECT 'train', train_id, load_date FROM staged_time_fact
    UNION ALL SELECT 'date', strftime(train_instance_date, '%Y-%m-%d'), load_date FROM staged_time_fact
    UNION ALL SELECT 'record', train_stop_record_id::VARCHAR, load_date FROM staged_position_fact
    UNION ALL SELECT 'station', station_code, load_date FROM staged_route_stop_dim
), known AS (
    SELECT 'route_stop' AS link_name, train_stop_id::VARCHAR AS value, load_date FROM staged_route_stop_dim
    UNION SELECT 'train', train_id, load_date FROM staged_train_dim
    UNION SELECT 'date', train_instance_date, load_date FROM staged_date_dim
    UNION SELECT 'record', train_stop_record_id::VARCHAR, load_date FROM staged_time_fact
    UNION SELECT 'station', code, load_date FROM staged_station_dim
)
SELECT
    link_name, load_date, count(*) AS n_rows, count(*) - count(value) AS n_null,
    count(value) FILTER (unknown) AS n_orphan_rows, count(DISTINCT value) FILTER (unknown) AS n_orphan_keys
FROM (
    SELECT *, NOT EXISTS (
        FROM known k WHERE k.link_name = u.link_name AND k.value = u.value AND k.load_date <= u.load_date
    ) AS unknown
    FROM used u
)
GROUP BY ALL
