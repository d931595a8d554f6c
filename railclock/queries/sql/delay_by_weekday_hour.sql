-- uses: known_arrivals
SELECT
    dayname(arrival_scheduled) AS day_of_week, hour(arrival_scheduled)::INT AS hour_of_day,
    count(*) AS n_arrivals, count(DISTINCT (train_id, train_instance_date)) AS n_runs,
    avg(delay_minutes) AS mean_delay_minutes, avg((delay_minutes > 0)::INT) AS delayed_share
FROM known_arrivals
GROUP BY ALL
