-- uses: typed_records
SELECT DISTINCT
    train_id, collected_at, train_instance_date, from_loc, to_loc, lat, lng, len(times)::INT AS n_entries,
    timezone('UTC', landed_at) AS landed_at
FROM typed_records
WHERE collected_at IS NOT NULL
