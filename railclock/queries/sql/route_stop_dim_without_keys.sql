-- The route-stop dimension but for its hashed id.
-- uses: numbered_entries
SELECT DISTINCT train_id, station_code, stop_number FROM numbered_entries
