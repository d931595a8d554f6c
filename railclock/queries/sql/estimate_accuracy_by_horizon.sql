-- uses: usable_entries, stop_delay_series
SELECT
    list_max(list_filter([0, 5, 15, 30, 60, 120], lambda h: h <= ahead)) AS horizon_minutes,
    count(*) AS n_forecasts, avg(miss) AS mean_error_minutes, avg(abs(miss)) AS mean_abs_error_minutes,
    avg((abs(miss) <= 5)::INT) AS within_5_share
FROM (
    SELECT (epoch(f.arrival_eta) - epoch(f.collected_at)) / 60 AS ahead,
        (epoch(f.arrival_eta) - epoch(s.arrival_eta)) / 60 AS miss
    FROM (SELECT DISTINCT * FROM usable_entries) f JOIN stop_delay_series s
        USING (train_id, train_instance_date, station_code)
    WHERE f.eta IS DISTINCT FROM 'ARR' AND f.collected_at < s.collected_at
)
WHERE ahead >= 0 AND miss IS NOT NULL
GROUP BY 1
