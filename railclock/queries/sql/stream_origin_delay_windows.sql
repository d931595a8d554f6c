-- uses: distinct_records
SELECT
    from_loc, time_bucket(INTERVAL 15 MINUTE, collected_at) - to_minutes(back) AS window_start, count(*) AS n_records,
    count(*) FILTER (delay > 0) AS n_delayed, avg(delay) AS mean_delay_minutes, max(delay) AS max_delay_minutes
FROM (
    SELECT from_loc, collected_at, next_entry.diff_min AS delay, unnest([0, 15, 30, 45]) AS back
    FROM distinct_records WHERE departed AND next_entry.diff_min IS NOT NULL
)
GROUP BY ALL
