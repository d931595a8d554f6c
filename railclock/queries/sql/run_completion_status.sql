-- uses: distinct_records, number_run_stops, stop_delay_series
SELECT r.*, coalesce(n_stops, 0) AS n_stops, coalesce(n_reached, 0) AS n_reached,
    coalesce(furthest = n_stops, false) AS is_terminal
FROM (
    SELECT
        train_id, train_instance_date,
        CASE WHEN bool_or(arrived) THEN 'arrived' WHEN bool_or(departed)
            THEN 'lost' ELSE 'not_departed' END AS run_status,
        count(*) AS n_records, min(collected_at) AS first_collected_at, max(collected_at) AS last_collected_at
    FROM distinct_records GROUP BY 1, 2
) r
LEFT JOIN (SELECT train_id, train_instance_date, count(*) AS n_stops FROM number_run_stops GROUP BY ALL)
    USING (train_id, train_instance_date)
LEFT JOIN (
    SELECT train_id, train_instance_date, count(*) AS n_reached, max(stop_number) AS furthest
    FROM stop_delay_series GROUP BY ALL
) USING (train_id, train_instance_date)
