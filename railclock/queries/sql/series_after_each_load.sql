-- The stop series as it stands after each load, whose date is as_of.
-- uses: ranked_fact_rows, high_water_marks, staged_load_dates
WITH facts AS (
    SELECT DISTINCT ON (as_of, train_stop_record_id) as_of, r.*
    FROM ranked_fact_rows r JOIN high_water_marks USING (load_date)
    JOIN (SELECT DISTINCT load_date AS as_of FROM staged_load_dates) ON load_date <= as_of
    WHERE collected_at > mark ORDER BY preference
), stops AS (
    SELECT DISTINCT ON (load_date, train_stop_id) * FROM staged_route_stop_dim
    ORDER BY train_id DESC, station_code DESC NULLS LAST, stop_number DESC NULLS LAST
)
SELECT DISTINCT ON (as_of, train_instance_id, f.train_stop_id)
    as_of, train_instance_id, f.train_stop_id, f.train_id, stop_number, arrival_eta, arrival_scheduled,
    date_sub('second', arrival_scheduled, arrival_eta) / 60 AS delay_minutes
FROM facts f ASOF LEFT JOIN stops s ON s.train_stop_id = f.train_stop_id AND f.as_of >= s.load_date
WHERE eta = 'ARR'
ORDER BY arrival_scheduled NULLS FIRST, collected_at, train_stop_record_id
