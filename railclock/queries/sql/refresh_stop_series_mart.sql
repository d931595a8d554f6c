-- uses: core_time_fact_high_water, core_route_stop_dim_upsert
SELECT *,
    lag(delay_minutes) OVER (PARTITION BY train_instance_id ORDER BY stop_number NULLS FIRST, train_stop_id)
        AS previous_delay_minutes,
    delay_minutes - coalesce(previous_delay_minutes, 0) AS delay_diff_minutes
FROM (
    SELECT DISTINCT ON (train_instance_id, train_stop_id)
        train_stop_record_id, fact.train_id, train_instance_id, arrival_eta, departure_estimated, departure_scheduled,
        train_instance_date, arrival_scheduled, train_stop_id, station_code, stop_number,
        date_sub('second', arrival_scheduled, arrival_eta) / 60 AS delay_minutes
    FROM core_time_fact_high_water fact LEFT JOIN core_route_stop_dim_upsert USING (train_stop_id)
    WHERE eta = 'ARR'
    ORDER BY arrival_scheduled NULLS FIRST, collected_at, train_stop_record_id
)
