-- The time fact but for its hashed ids.
-- uses: numbered_entries
SELECT
    train_id, arrived, departed, train_instance_date, estimated, scheduled, eta, diff, diff_min, departure_estimated,
    departure_scheduled, arrival_eta, arrival_scheduled, collected_at, station_code, stop_number
FROM numbered_entries
