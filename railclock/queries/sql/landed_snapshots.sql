-- The records of the files in the landing folder.
-- uses: lake_snapshots
SELECT * FROM lake_snapshots WHERE is_landed
