-- uses: first_visits
WITH states AS (
    SELECT *, coalesce(eta = 'ARR', false) AS reached FROM first_visits
), changes AS (
    SELECT *, reached IS DISTINCT FROM lag(reached) OVER w OR arrival_eta IS DISTINCT FROM lag(arrival_eta) OVER w
        OR arrival_scheduled IS DISTINCT FROM lag(arrival_scheduled) OVER w AS changed
    FROM states WINDOW w AS (PARTITION BY train_id, train_instance_date, station_code ORDER BY collected_at)
), revisions AS (
    SELECT *, sum(changed::INT) OVER (PARTITION BY train_id, train_instance_date, station_code ORDER BY collected_at)
        AS revision
    FROM changes
)
SELECT
    train_id, train_instance_date, station_code, min(collected_at) AS valid_from,
    lead(min(collected_at)) OVER (PARTITION BY train_id, train_instance_date, station_code ORDER BY revision)
        AS valid_to,
    arrival_eta, arrival_scheduled, reached, count(*) AS n_collections
FROM revisions
GROUP BY train_id, train_instance_date, station_code, revision, arrival_eta, arrival_scheduled, reached
