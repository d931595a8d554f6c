-- uses: stop_delay_series, build_train_dim
SELECT
    s.train_id, train_instance_date, station_code, stop_number, arrival_eta, arrival_scheduled, departure_estimated,
    departure_scheduled, delay_minutes, from_loc AS departing_location, to_loc AS final_arrival_destination
FROM stop_delay_series s LEFT JOIN build_train_dim t ON t.train_id = s.train_id AND t.is_current
QUALIFY stop_number = max(stop_number) OVER (PARTITION BY s.train_id, train_instance_date)
