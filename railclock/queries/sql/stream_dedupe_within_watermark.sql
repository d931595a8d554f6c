-- The rows land in three equal spans of time. A record is late by what the spans before its own have brought.
-- uses: stream_dedupe_records
WITH span AS (SELECT floor(epoch(min(landed_at)))::BIGINT AS since, floor(epoch(max(landed_at)))::BIGINT + 1 AS until
    FROM train_snapshots)
SELECT * EXCLUDE (delivery)
FROM (
    SELECT r.*, 3 * (floor(epoch(landed_at))::BIGINT - since) // (until - since) AS delivery
    FROM stream_dedupe_records r, span
)
QUALIFY (collected_at < max(collected_at) OVER (ORDER BY delivery RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    - INTERVAL 2 HOUR) IS NOT true
