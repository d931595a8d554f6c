-- uses: final_stop_per_run
SELECT
    departing_location, final_arrival_destination, day AS train_instance_date,
    count(*) FILTER (age = 0) AS n_runs,
    count(*) FILTER (age < 7) AS week_runs,
    avg(delay_minutes) FILTER (age < 7) AS week_mean_delay,
    avg((delay_minutes > 0)::INT) FILTER (age < 7) AS week_delayed_share,
    avg(delay_minutes) FILTER (age >= 7) AS prior_week_mean_delay
FROM (
    SELECT *, train_instance_date + age::INT AS day
    FROM (SELECT *, unnest(range(14)) AS age FROM final_stop_per_run WHERE delay_minutes IS NOT NULL)
)
GROUP BY 1, 2, 3
HAVING n_runs > 0
