-- uses: refresh_stop_series_mart, core_train_dim_upsert
SELECT DISTINCT ON (train_instance_id)
    train_instance_id, train_id, arrival_eta, arrival_scheduled, from_loc AS departing_location,
    to_loc AS final_arrival_destination, departure_estimated, departure_scheduled
FROM refresh_stop_series_mart LEFT JOIN core_train_dim_upsert USING (train_id)
ORDER BY stop_number DESC NULLS LAST, arrival_eta DESC NULLS LAST, train_stop_id
