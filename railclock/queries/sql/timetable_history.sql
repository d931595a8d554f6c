-- uses: number_run_stops
WITH patterns AS (
    SELECT
        train_id, train_instance_date, string_agg(station_code, '>' ORDER BY stop_number) AS stop_codes,
        (epoch(min(departure_scheduled)) - epoch(train_instance_date))::BIGINT AS start_seconds
    FROM number_run_stops GROUP BY 1, 2
), changes AS (
    SELECT *, stop_codes IS DISTINCT FROM lag(stop_codes) OVER w
        OR start_seconds IS DISTINCT FROM lag(start_seconds) OVER w AS changed
    FROM patterns WINDOW w AS (PARTITION BY train_id ORDER BY train_instance_date)
), versions AS (
    SELECT *, (sum(changed::INT) OVER (PARTITION BY train_id ORDER BY train_instance_date))::INT AS version_number
    FROM changes
)
SELECT
    train_id, version_number, stop_codes, start_seconds, min(train_instance_date) AS valid_from,
    lead(min(train_instance_date)) OVER (PARTITION BY train_id ORDER BY version_number) AS valid_to, count(*) AS n_runs
FROM versions
GROUP BY 1, 2, 3, 4
