-- uses: snapshots=landed_snapshots, numbered_entries
SELECT
    train_id, train_instance_date, collected_at, station_code, stop_number, eta, arrival_eta, arrival_scheduled,
    CASE WHEN e.longitude IS NOT NULL THEN e.latitude END AS latitude,
    CASE WHEN e.latitude IS NOT NULL THEN e.longitude END AS longitude,
    dayname(train_instance_date) AS day_of_week
FROM numbered_entries e
