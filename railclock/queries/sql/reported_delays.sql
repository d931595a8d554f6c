-- The values that approx_station_delay_quantiles summarises.
-- uses: usable_entries
SELECT DISTINCT train_id, collected_at, entry_position, station_code, diff_min
FROM usable_entries
WHERE station_code IS NOT NULL AND diff_min IS NOT NULL
