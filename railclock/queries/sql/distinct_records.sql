-- The usable records, copies once.
-- uses: typed_records
SELECT DISTINCT ON (train_id, collected_at) *
FROM typed_records
WHERE collected_at IS NOT NULL AND train_instance_date IS NOT NULL
