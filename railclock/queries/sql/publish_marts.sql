-- uses: series_after_each_load
WITH runs AS (
    SELECT DISTINCT ON (as_of, train_instance_id)
        as_of, train_id, arrival_eta > arrival_scheduled AS delayed, count(*) OVER run AS n_stops,
        max(delay_minutes) OVER run AS worst
    FROM series_after_each_load
    WHERE as_of IN (
        SELECT load_date FROM staged_load_dates WHERE table_name IN ('time_fact', 'route_stop_dim', 'train_dim'))
    WINDOW run AS (PARTITION BY as_of, train_instance_id)
    ORDER BY stop_number DESC NULLS LAST, arrival_eta DESC NULLS LAST, train_stop_id
), routes AS (
    SELECT DISTINCT ON (load_date, train_id) * FROM staged_train_dim
    ORDER BY from_loc DESC NULLS LAST, to_loc DESC NULLS LAST
)
SELECT
    as_of AS load_date, from_loc AS departing_location, to_loc AS final_arrival_destination, count(*) AS n_runs,
    count(*) FILTER (delayed) AS n_delayed_runs, sum(n_stops)::BIGINT AS n_stops, max(worst) AS max_stop_delay
FROM runs ASOF LEFT JOIN routes ON routes.train_id = runs.train_id AND as_of >= routes.load_date
GROUP BY 1, 2, 3
