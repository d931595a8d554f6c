-- The rows of all fourteen tables after each load. Once replaced data is freed, no more than these are stored.
-- uses: merge_staging_into_core, series_after_each_load
WITH loads AS (SELECT DISTINCT load_date AS as_of FROM staged_load_dates),
star AS (
    SELECT as_of,
        unnest(['time_fact', 'position_fact', 'train_dim', 'station_dim', 'date_dim', 'route_stop_dim']) AS name
    FROM loads
), counts AS (
    SELECT as_of, 'staging' AS layer, name,
        (SELECT n_rows FROM staged_load_dates WHERE table_name = name AND load_date = as_of) AS n
    FROM star
    UNION ALL SELECT as_of, 'core', name,
        (SELECT max(n_core) FROM merge_staging_into_core WHERE table_name = name AND load_date <= as_of)
    FROM star
    UNION ALL SELECT as_of, 'marts', unnest(['time_series_train', 'on_time_train_instance']),
        unnest([count(train_instance_id), count(DISTINCT train_instance_id)])
    FROM loads LEFT JOIN series_after_each_load USING (as_of) GROUP BY as_of
)
SELECT as_of AS load_date, layer, name AS table_name, coalesce(n, 0) AS n_rows, n_rows AS n_rows_stored FROM counts
