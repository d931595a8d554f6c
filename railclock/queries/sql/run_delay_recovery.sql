-- uses: known_arrivals
SELECT
    r.train_id, r.train_instance_date, onset_code, peak_code, peak_delay, a.station_code AS recovery_code,
    a.stop_number - peak_number AS stops_to_recover, last_delay, peak_delay - last_delay AS recovered_minutes
FROM (
    SELECT
        train_id, train_instance_date,
        first(station_code ORDER BY stop_number) FILTER (delay_minutes > 5) AS onset_code,
        first(station_code ORDER BY delay_minutes DESC, stop_number) AS peak_code,
        first(stop_number ORDER BY delay_minutes DESC, stop_number) AS peak_number,
        max(delay_minutes) AS peak_delay,
        last(delay_minutes ORDER BY stop_number) AS last_delay
    FROM known_arrivals GROUP BY ALL
) r
LEFT JOIN known_arrivals a ON a.train_id = r.train_id AND a.train_instance_date = r.train_instance_date
    AND a.stop_number > peak_number AND a.delay_minutes <= 5
WHERE peak_delay > 5
QUALIFY row_number() OVER (PARTITION BY r.train_id, r.train_instance_date ORDER BY a.stop_number) = 1
