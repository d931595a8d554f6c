-- The entries of usable records; copies stay.
-- uses: flatten_stop_times
SELECT * RENAME (code AS station_code) FROM flatten_stop_times
WHERE collected_at IS NOT NULL AND train_instance_date IS NOT NULL
