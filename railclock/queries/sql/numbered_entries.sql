-- The entries of usable records with their stop numbers.
-- uses: usable_entries, number_run_stops
SELECT e.*, n.stop_number
FROM usable_entries e LEFT JOIN number_run_stops n USING (train_id, train_instance_date, station_code)
