-- The mark that each load meets: the greatest collection time among the rows that earlier loads kept.
-- uses: ranked_fact_rows
WITH RECURSIVE loads AS (
    SELECT load_date, lead(load_date) OVER (ORDER BY load_date) AS next_load
    FROM (SELECT DISTINCT load_date FROM staged_time_fact)
), marks AS (
    SELECT min(load_date) AS load_date, '-infinity'::TIMESTAMP AS mark FROM loads
    UNION ALL
    SELECT next_load, greatest(mark, max(kept_at))
    FROM (
        SELECT next_load, mark, arg_min(collected_at, preference) AS kept_at
        FROM marks m JOIN loads USING (load_date)
        LEFT JOIN ranked_fact_rows r ON r.load_date = m.load_date AND r.collected_at > m.mark
        WHERE next_load IS NOT NULL
        GROUP BY next_load, mark, train_stop_record_id
    )
    GROUP BY next_load, mark
)
SELECT * FROM marks
