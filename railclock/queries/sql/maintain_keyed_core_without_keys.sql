-- The two core facts of the weekly cycles side by side, apart from their hashed id.
-- uses: snapshots=accepted_snapshots, numbered_entries
WITH timed AS (
    SELECT DISTINCT ON (train_id, collected_at, station_code) * FROM numbered_entries ORDER BY entry_position
), placed AS (
    SELECT DISTINCT
        train_id, instance::DATE AS train_instance_date, strptime(collected_at, '%Y-%m-%d_%H_%M') AS collected_at,
        unnest([e.code FOR e IN times]) AS station_code, lat, lng
    FROM weekly_snapshots WHERE lat IS NOT NULL AND lng IS NOT NULL
)
SELECT
    coalesce(t.train_id, p.train_id) AS train_id,
    coalesce(t.train_instance_date, p.train_instance_date) AS train_instance_date,
    coalesce(t.collected_at, p.collected_at) AS collected_at, coalesce(t.station_code, p.station_code) AS station_code,
    t.train_id IS NOT NULL AS in_time_fact, stop_number, eta, arrival_eta, arrival_scheduled,
    lat AS latitude, lng AS longitude
FROM timed t FULL JOIN placed p
    ON t.train_id = p.train_id AND t.collected_at = p.collected_at
    AND t.station_code IS NOT DISTINCT FROM p.station_code
