-- uses: final_stop_per_run
SELECT
    threshold_minutes,
    count(train_id) AS n_runs,
    count(delay_minutes) AS n_known,
    count(*) FILTER (delay_minutes > threshold_minutes) AS n_delayed,
    n_delayed / nullif(n_known, 0) AS delayed_share,
    avg(delay_minutes) FILTER (delay_minutes > threshold_minutes) AS mean_delay_when_delayed
FROM (VALUES (0), (5), (15), (30), (60)) t(threshold_minutes) LEFT JOIN final_stop_per_run ON true
GROUP BY threshold_minutes
