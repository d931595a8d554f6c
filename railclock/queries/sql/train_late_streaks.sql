-- uses: final_stop_per_run
SELECT
    train_id, min(train_instance_date) AS first_date, max(train_instance_date) AS last_date, count(*) AS n_runs,
    sum(delay_minutes) AS total_delay_minutes, bool_or(train_instance_date = latest_date) AS is_ongoing
FROM (
    SELECT *,
        max(train_instance_date) OVER (PARTITION BY train_id) AS latest_date,
        row_number() OVER (PARTITION BY train_id ORDER BY train_instance_date)
            - row_number() OVER (PARTITION BY train_id, delay_minutes > 0 ORDER BY train_instance_date) AS streak
    FROM final_stop_per_run WHERE delay_minutes IS NOT NULL
)
WHERE delay_minutes > 0
GROUP BY train_id, streak
HAVING count(*) >= 3
