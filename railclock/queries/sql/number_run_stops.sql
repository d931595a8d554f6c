-- uses: usable_entries
SELECT *, row_number() OVER (
    PARTITION BY train_id, train_instance_date
    ORDER BY arrival_scheduled NULLS FIRST, departure_scheduled NULLS FIRST, station_code
)::INT AS stop_number
FROM (
    SELECT train_id, train_instance_date, station_code, station, arrival_scheduled, departure_scheduled
    FROM usable_entries
    WHERE station_code IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY train_id, train_instance_date, station_code ORDER BY collected_at DESC, entry_position
    ) = 1
)
