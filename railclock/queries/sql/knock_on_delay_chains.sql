-- uses: stop_delay_series
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY train_id, train_instance_date, stop_number) AS id FROM stop_delay_series
), late AS MATERIALIZED (
    SELECT * FROM numbered WHERE delay_minutes > 5
), parents AS MATERIALIZED (
    SELECT a.id, coalesce(own.id, ahead.id) AS parent
    FROM late a
    LEFT JOIN late own ON own.id = a.id - 1 AND own.train_id = a.train_id
        AND own.train_instance_date = a.train_instance_date AND own.arrival_eta < a.arrival_eta
    LEFT JOIN late ahead ON ahead.station_code = a.station_code
        AND ahead.arrival_eta < a.arrival_eta AND ahead.arrival_eta >= a.arrival_eta - INTERVAL 30 MINUTE
    QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY ahead.arrival_eta DESC, ahead.id) = 1
), chains AS (
    SELECT id, id AS root, 0::BIGINT AS chain_depth FROM parents WHERE parent IS NULL
    UNION ALL
    SELECT p.id, root, chain_depth + 1 FROM chains c JOIN parents p ON p.parent = c.id
)
SELECT
    a.train_id, a.train_instance_date, a.station_code, a.delay_minutes, r.train_id AS root_train_id,
    r.train_instance_date AS root_date, r.station_code AS root_station_code, chain_depth
FROM chains c JOIN late a ON a.id = c.id JOIN late r ON r.id = c.root
