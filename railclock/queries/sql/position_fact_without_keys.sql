-- The position fact but for its hashed ids.
-- uses: numbered_entries
SELECT DISTINCT
    train_id, train_instance_date, collected_at AS collected_at_t, stop_number, latitude, longitude, speed, direction
FROM numbered_entries
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
