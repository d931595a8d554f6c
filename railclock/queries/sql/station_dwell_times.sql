-- uses: usable_entries
SELECT
    station_code, count(*) AS n_calls, avg(dwell) AS mean_dwell_seconds, avg(planned) AS mean_planned_seconds,
    max(dwell)::BIGINT AS max_dwell_seconds, count(*) FILTER (dwell > planned) AS n_overruns,
    avg(epoch(departure_estimated) - epoch(departure_scheduled)) AS mean_departure_delay_seconds
FROM (
    SELECT *, epoch(departure_estimated) - epoch(arrival_eta) AS dwell,
        epoch(departure_scheduled) - epoch(arrival_scheduled) AS planned
    FROM usable_entries
    WHERE eta = 'ARR' AND station_code IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY train_id, train_instance_date, station_code ORDER BY collected_at DESC, entry_position
    ) = 1
)
WHERE dwell >= 0 AND planned >= 0
GROUP BY ALL
