-- uses: lake_documents, landed_snapshots
SELECT
    file_path, record_position, false AS corrupt, train_id, collected_at, instance, from_loc, to_loc, departed, arrived,
    lat, lng, speed, direction, len(times)::INT AS n_entries
FROM landed_snapshots
UNION ALL BY NAME
SELECT file_path, 0 AS record_position, true AS corrupt FROM lake_documents WHERE is_landed AND records IS NULL
