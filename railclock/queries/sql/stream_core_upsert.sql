-- uses: first_visits
SELECT
    train_id, train_instance_date, station_code, collected_at, eta, diff_min, arrival_eta, arrival_scheduled,
    departure_estimated, departure_scheduled
FROM first_visits
QUALIFY collected_at = max(collected_at) OVER (PARTITION BY train_id, train_instance_date, station_code)
