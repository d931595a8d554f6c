-- uses: final_stop_per_run
SELECT
    period_level,
    CASE period_level
        WHEN 'day' THEN train_instance_date
        WHEN 'month' THEN date_trunc('month', train_instance_date)::DATE
        WHEN 'year' THEN date_trunc('year', train_instance_date)::DATE
    END AS period_start,
    all_origins,
    CASE WHEN NOT all_origins THEN departing_location END AS departing_location,
    count(*) AS n_runs,
    count(delay_minutes) AS n_known,
    count(*) FILTER (delay_minutes > 0) AS n_delayed,
    avg(delay_minutes) AS mean_delay_minutes
FROM (
    SELECT *, unnest([false, true]) AS all_origins
    FROM (SELECT *, unnest(['day', 'month', 'year', 'all']) AS period_level FROM final_stop_per_run)
)
GROUP BY 1, 2, 3, 4
