-- uses: numbered_entries
SELECT *, coalesce(delay_minutes - previous_delay_minutes, delay_minutes) AS delay_diff_minutes
FROM (
    SELECT *, lag(delay_minutes) OVER (PARTITION BY train_id, train_instance_date ORDER BY stop_number)
        AS previous_delay_minutes
    FROM (
        SELECT
            train_id, train_instance_date, station_code, stop_number, collected_at, arrival_eta, arrival_scheduled,
            departure_estimated, departure_scheduled,
            (epoch(arrival_eta) - epoch(arrival_scheduled)) / 60 AS delay_minutes
        FROM numbered_entries
        WHERE eta = 'ARR' AND station_code IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY train_id, train_instance_date, station_code
            ORDER BY arrival_scheduled NULLS FIRST, collected_at, entry_position
        ) = 1
    )
)
