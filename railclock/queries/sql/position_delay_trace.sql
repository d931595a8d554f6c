-- uses: fixes, known_arrivals
SELECT
    f.train_id, f.train_instance_date, f.collected_at, lat AS latitude, lng AS longitude,
    a.station_code AS last_station_code, a.delay_minutes AS last_delay_minutes,
    date_diff('second', a.arrival_eta, f.collected_at) AS seconds_since_arrival
FROM fixes f
LEFT JOIN known_arrivals a
    ON a.train_id = f.train_id AND a.train_instance_date = f.train_instance_date AND a.arrival_eta <= f.collected_at
QUALIFY row_number() OVER (PARTITION BY f.train_id, f.collected_at ORDER BY a.arrival_eta DESC, a.stop_number DESC) = 1
