SELECT
    train_stop_record_id, train_instance_id, train_stop_id, load_date, timezone('UTC', f.collected_at) AS collected_at,
    timezone('UTC', f.arrival_eta) AS arrival_eta, diff_min, latitude, longitude, speed
FROM staged_time_fact f JOIN staged_position_fact p USING (train_stop_record_id, train_instance_id, load_date)
WHERE p.collected_at_t = f.collected_at AND f.arrival_eta IS NOT NULL AND eta IS DISTINCT FROM 'ARR'
