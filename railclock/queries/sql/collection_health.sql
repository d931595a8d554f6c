-- uses: typed_records
WITH records AS (
    SELECT
        collected_at::DATE AS collection_date, (hour(collected_at) * 60 + minute(collected_at)) // 5 AS slot,
        count(*) AS n_copies, max(epoch_us(landed_at)) - epoch_us(collected_at) AS lag_micros
    FROM typed_records WHERE collected_at IS NOT NULL GROUP BY train_id, collected_at
), slots AS (
    SELECT day::DATE AS collection_date, unnest(range(288)) AS slot
    FROM (
        SELECT unnest(generate_series(min(collection_date), max(collection_date), INTERVAL 1 DAY)) AS day FROM records
    )
), silences AS (
    SELECT collection_date, seen,
        slot - coalesce(max(seen) OVER (PARTITION BY collection_date ORDER BY slot), -1) AS silent_for
    FROM slots LEFT JOIN (SELECT DISTINCT collection_date, slot, slot AS seen FROM records)
        USING (collection_date, slot)
)
SELECT
    collection_date, n_slots_seen, longest_gap_slots, count(n_copies) AS n_records,
    coalesce(sum(n_copies - 1), 0)::BIGINT AS n_extra_copies, count(*) FILTER (lag_micros > 300000000) AS n_late,
    max(lag_micros) // 1000000 AS max_lag_seconds
FROM (
    SELECT collection_date, count(seen)::INT AS n_slots_seen, max(silent_for)::INT AS longest_gap_slots
    FROM silences GROUP BY 1
)
LEFT JOIN records USING (collection_date)
GROUP BY 1, 2, 3
