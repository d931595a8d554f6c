-- uses: known_arrivals
SELECT *, row_number() OVER (PARTITION BY train_id ORDER BY mean_delay_diff DESC, station_code) = 1 AS is_worst_stop
FROM (
    SELECT
        train_id, station_code, first(stop_number ORDER BY frequency DESC, stop_number) AS usual_stop_number,
        count(*) AS n_runs, avg(delay_minutes) AS mean_delay, stddev_samp(delay_minutes) AS stddev_delay,
        sum(diff_seconds) / (60 * count(*)) AS mean_delay_diff
    FROM (SELECT *, count(*) OVER (PARTITION BY train_id, station_code, stop_number) AS frequency FROM known_arrivals)
    GROUP BY ALL
)
