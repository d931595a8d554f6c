-- uses: snapshots=accepted_snapshots, final_stop_per_run
SELECT f.* REPLACE (from_loc AS departing_location, to_loc AS final_arrival_destination)
FROM final_stop_per_run f
JOIN (SELECT DISTINCT ON (train_id) train_id, from_loc, to_loc FROM weekly_snapshots ORDER BY collected_at DESC)
    USING (train_id)
