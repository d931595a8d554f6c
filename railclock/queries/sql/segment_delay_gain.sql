-- uses: known_arrivals
SELECT
    from_code, to_code, count(*) AS n_legs, count(DISTINCT train_id) AS n_trains, avg(gain) AS mean_gain,
    max(gain) AS max_gain, sum(greatest(gain, 0)) AS minutes_lost, sum(greatest(-gain, 0)) AS minutes_recovered
FROM (
    SELECT train_id, a.station_code AS from_code, b.station_code AS to_code, b.delay_minutes - a.delay_minutes AS gain
    FROM known_arrivals a JOIN known_arrivals b USING (train_id, train_instance_date)
    WHERE b.stop_number = a.stop_number + 1
)
GROUP BY ALL
