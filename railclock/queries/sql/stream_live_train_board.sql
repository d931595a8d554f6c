-- uses: distinct_records, fixes
SELECT
    train_id, r.train_instance_date, r.collected_at,
    CASE WHEN r.arrived THEN 'arrived' WHEN r.departed THEN 'running' ELSE 'waiting' END AS train_status,
    r.next_entry.code AS next_code, r.next_entry.diff_min AS live_delay_minutes,
    f.lat AS latitude, f.lng AS longitude, f.collected_at AS position_at
FROM (SELECT DISTINCT ON (train_id) * FROM distinct_records ORDER BY collected_at DESC) r
LEFT JOIN (SELECT DISTINCT ON (train_id) * FROM fixes ORDER BY collected_at DESC) f USING (train_id)
