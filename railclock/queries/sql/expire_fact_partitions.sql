SELECT
    train_instance_date, count(*) AS n_rows_written, expired, count(*) FILTER (NOT expired) AS n_rows_left,
    count(DISTINCT train_instance_id) FILTER (NOT expired) AS n_runs_left
FROM (
    SELECT *, coalesce(max(train_instance_date) OVER () - train_instance_date >= 14, false) AS expired
    FROM staged_time_fact
)
GROUP BY ALL
