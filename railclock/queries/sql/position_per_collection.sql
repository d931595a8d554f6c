-- uses: fixes
SELECT train_id, train_instance_date, collected_at, lat AS latitude, lng AS longitude, speed, direction FROM fixes
