SELECT *,
    min(load_date) OVER (PARTITION BY train_stop_id) AS first_load_date,
    count(*) OVER (PARTITION BY train_stop_id, load_date) AS n_candidates
FROM staged_route_stop_dim
QUALIFY row_number() OVER (
    PARTITION BY train_stop_id ORDER BY load_date DESC, train_id DESC, station_code DESC NULLS LAST,
    stop_number DESC NULLS LAST
) = 1
