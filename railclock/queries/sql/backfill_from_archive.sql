-- uses: snapshots=lake_snapshots, accepted_snapshots, distinct_records, stop_delay_series, final_stop_per_run
SELECT train_id, train_instance_date, n_records, n_recovered, coalesce(n_arrivals, 0) AS n_arrivals,
    delay_minutes AS final_delay_minutes
FROM (
    SELECT r.train_id, train_instance_date, count(*) AS n_records, count(*) - count(a.train_id) AS n_recovered
    FROM distinct_records r
    LEFT JOIN (SELECT DISTINCT train_id, collected_at FROM accepted_snapshots) a
        ON a.train_id = r.train_id AND a.collected_at = r.stamp
    WHERE len(times) > 0
    GROUP BY ALL
)
LEFT JOIN (SELECT train_id, train_instance_date, count(*) AS n_arrivals FROM stop_delay_series GROUP BY ALL)
    USING (train_id, train_instance_date)
LEFT JOIN final_stop_per_run USING (train_id, train_instance_date)
