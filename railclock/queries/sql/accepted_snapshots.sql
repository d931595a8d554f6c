-- The records that reach the core time fact in the weekly cycles.
-- uses: weekly_snapshots
SELECT * FROM weekly_snapshots WHERE accepted
