-- uses: snapshots=landed_snapshots, typed_entries
SELECT
    file_path, record_position, entry_position, train_id, collected_at, train_instance_date, code, eta,
    arrival_eta, arrival_scheduled
FROM typed_entries
