-- uses: typed_entries
SELECT
    train_id, from_loc, to_loc, arrived, departed, collected_at, train_instance_date, entry_position, station, code,
    estimated, scheduled, eta, diff, diff_min, departure_estimated, departure_scheduled, arrival_eta, arrival_scheduled,
    lat AS latitude, lng AS longitude, speed, direction
FROM typed_entries
