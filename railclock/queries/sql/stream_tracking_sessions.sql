-- uses: distinct_records
SELECT
    train_id, train_instance_date, first_collected_at, max(collected_at) AS last_collected_at, count(*) AS n_records,
    coalesce(bool_or(arrived), false) AS saw_arrival
FROM (
    SELECT *, max(collected_at) FILTER (previous IS NULL OR collected_at > previous + INTERVAL 10 MINUTE)
        OVER (PARTITION BY train_id, train_instance_date ORDER BY collected_at) AS first_collected_at
    FROM (
        SELECT *, lag(collected_at) OVER (PARTITION BY train_id, train_instance_date ORDER BY collected_at) AS previous
        FROM distinct_records
    )
)
GROUP BY ALL
