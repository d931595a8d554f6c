-- uses: distinct_records
SELECT *, last_collected_at = max(last_collected_at) OVER (PARTITION BY train_id) AS is_current
FROM (
    SELECT train_id, from_loc, to_loc, max(collected_at) AS last_collected_at
    FROM distinct_records WHERE len(times) > 0 GROUP BY ALL
)
