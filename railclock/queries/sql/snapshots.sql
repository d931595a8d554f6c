-- The records that the delay statements start from. The lake statements put their own in its place.
SELECT * FROM train_snapshots
