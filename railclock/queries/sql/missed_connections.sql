-- uses: stop_delay_series
SELECT
    station_code, train_instance_date, sum(offered)::BIGINT AS n_connections, sum(missed)::BIGINT AS n_missed,
    count(*) AS n_arrivals, count(*) FILTER (missed = offered) AS n_stranded
FROM (
    SELECT
        a.station_code, a.train_instance_date, a.train_id, count(*) AS offered,
        count(*) FILTER (d.departure_estimated < a.arrival_eta + INTERVAL 5 MINUTE) AS missed
    FROM stop_delay_series a JOIN stop_delay_series d ON d.station_code = a.station_code AND d.train_id <> a.train_id
    WHERE epoch(d.departure_scheduled) - epoch(a.arrival_scheduled) BETWEEN 300 AND 1800
        AND a.arrival_eta IS NOT NULL AND d.departure_estimated IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
