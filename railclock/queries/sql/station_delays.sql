-- uses: stop_delay_series, build_station_dim
SELECT
    station_code, station, count(*) AS n_arrivals, count(delay_minutes) AS n_known,
    avg(delay_minutes) AS mean_delay, max(delay_minutes) AS max_delay,
    list(delay_minutes ORDER BY delay_minutes NULLS LAST)[(n_known + 1) // 2] AS median_delay,
    list(delay_minutes ORDER BY delay_minutes NULLS LAST)[(9 * n_known + 9) // 10] AS p90_delay,
    avg(delay_diff_minutes) AS mean_delay_diff, avg((delay_minutes > 0)::INT) AS delayed_share
FROM stop_delay_series LEFT JOIN build_station_dim ON code = station_code AND is_current
GROUP BY station_code, station
