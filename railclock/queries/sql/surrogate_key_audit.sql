SELECT
    key_name, key_value, count(DISTINCT meaning) AS n_meanings, count(*) AS n_rows,
    count(DISTINCT train_id) AS n_trains, min(load_date) AS first_load_date
FROM (
    SELECT 'train_instance_id' AS key_name, train_instance_id AS key_value, train_id, load_date,
        [train_id, train_instance_date::VARCHAR] AS meaning
    FROM staged_time_fact
    UNION ALL
    SELECT 'train_stop_record_id', train_stop_record_id, train_id, load_date,
        [train_instance_id, train_stop_id, epoch_us(collected_at), epoch_us(arrival_scheduled)]::VARCHAR[]
    FROM staged_time_fact
    UNION ALL
    SELECT 'train_stop_id', train_stop_id, train_id, load_date, [train_id, stop_number::VARCHAR, station_code]
    FROM staged_route_stop_dim
)
GROUP BY ALL
HAVING n_meanings > 1
