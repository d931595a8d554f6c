-- Each step of a run from one stop to the next, with its scheduled seconds.
-- uses: number_run_stops
SELECT a.station_code AS source, b.station_code AS target,
    date_diff('second', a.departure_scheduled, b.arrival_scheduled) AS ride
FROM number_run_stops a JOIN number_run_stops b USING (train_id, train_instance_date)
WHERE b.stop_number = a.stop_number + 1
