-- uses: known_arrivals
SELECT
    station_code, train_instance_date, count(*) AS n_arrivals, avg(gap) AS mean_gap_seconds,
    avg(planned) AS mean_planned_gap_seconds, count(*) FILTER (gap < planned / 2) AS n_bunched
FROM (
    SELECT *,
        epoch(arrival_eta) - lag(epoch(arrival_eta))
            OVER (PARTITION BY station_code ORDER BY arrival_eta, train_id, train_instance_date) AS gap,
        epoch(arrival_scheduled) - lag(epoch(arrival_scheduled))
            OVER (PARTITION BY station_code ORDER BY arrival_scheduled, train_id, train_instance_date) AS planned
    FROM known_arrivals
)
GROUP BY ALL
