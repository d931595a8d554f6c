-- From each distinct usable record, the first entry of every non-null code.
-- uses: usable_entries
SELECT * FROM usable_entries
WHERE station_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY train_id, collected_at, station_code ORDER BY entry_position) = 1
