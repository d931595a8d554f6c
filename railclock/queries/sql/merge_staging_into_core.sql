-- uses: high_water_marks
WITH staged AS (
    SELECT 'time_fact' AS table_name, load_date, train_stop_record_id::VARCHAR AS id, collected_at IS NULL AS rejected,
        coalesce(timezone('UTC', collected_at) <= mark, false) AS skipped
    FROM staged_time_fact JOIN high_water_marks USING (load_date)
    UNION ALL SELECT 'position_fact', load_date, train_stop_record_id::VARCHAR, collected_at_t IS NULL, false
    FROM staged_position_fact
    UNION ALL SELECT 'train_dim', load_date, train_id, train_id IS NULL, false FROM staged_train_dim
    UNION ALL SELECT 'station_dim', load_date, code, code IS NULL, false FROM staged_station_dim
    UNION ALL SELECT 'date_dim', load_date, train_instance_date, train_instance_date IS NULL, false FROM staged_date_dim
    UNION ALL SELECT 'route_stop_dim', load_date, train_stop_id::VARCHAR, train_stop_id IS NULL, false
    FROM staged_route_stop_dim
), judged AS (
    SELECT *, NOT rejected AND NOT skipped AS taken,
        min(load_date) FILTER (NOT rejected AND NOT skipped) OVER (PARTITION BY table_name, id) AS inserted_on
    FROM staged
)
SELECT *, (sum(n_inserted) OVER (PARTITION BY table_name ORDER BY load_date))::BIGINT AS n_core
FROM (
    SELECT
        table_name, load_date, count(*) AS n_staged, count(*) FILTER (rejected) AS n_rejected,
        count(*) FILTER (skipped) AS n_skipped,
        count(DISTINCT id) FILTER (taken AND load_date = inserted_on) AS n_inserted,
        count(DISTINCT id) FILTER (taken AND load_date > inserted_on) AS n_matched
    FROM judged GROUP BY ALL
)
