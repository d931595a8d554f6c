-- The exact counts that approx_distinct_runs estimates.
SELECT load_date, count(*) AS n_rows, count(DISTINCT train_instance_id) AS n_runs,
       count(DISTINCT train_stop_id) AS n_route_stops, count(DISTINCT train_stop_record_id) AS n_records
FROM staged_time_fact
GROUP BY ROLLUP (load_date)
