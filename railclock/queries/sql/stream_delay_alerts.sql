-- An alert is all that lies between a run's first high reading and the calm reading that follows it.
-- uses: distinct_records
WITH readings AS (
    SELECT
        train_id, train_instance_date, collected_at, next_entry.diff_min AS delay,
        min(collected_at) FILTER (next_entry.diff_min < 10)
            OVER (PARTITION BY train_id, train_instance_date ORDER BY collected_at DESC) AS closed_at
    FROM distinct_records WHERE next_entry.diff_min IS NOT NULL
)
SELECT train_id, train_instance_date, opened_at, closed_at, count(*) AS n_records, max(delay) AS peak_delay_minutes
FROM (
    SELECT *, min(collected_at) FILTER (delay >= 15) OVER (PARTITION BY train_id, train_instance_date, closed_at)
        AS opened_at
    FROM readings
)
WHERE collected_at >= opened_at AND delay >= 10
GROUP BY ALL
