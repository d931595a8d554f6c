-- Each step carries all best times forward, until a step improves none.
-- uses: number_run_stops, rides
WITH RECURSIVE edges AS (
    SELECT source, target, min(ride) AS ride, 1 AS hop FROM rides WHERE ride > 0 GROUP BY 1, 2
    UNION ALL
    SELECT DISTINCT station_code, station_code, 0, 0 FROM number_run_stops
), steps AS (
    (
        SELECT station_code, [0, 0]::BIGINT[] AS best, true AS improving
        FROM number_run_stops GROUP BY station_code ORDER BY count(*) DESC, station_code LIMIT 1
    )
    UNION ALL
    SELECT target, offer, bool_or(offer IS DISTINCT FROM known) OVER ()
    FROM (
        SELECT target, min([best[1] + ride, best[2] + hop]) AS offer, min(best) FILTER (hop = 0) AS known
        FROM steps JOIN edges ON source = station_code WHERE improving GROUP BY target
    )
)
SELECT station_code, min(best)[1] AS ride_seconds, min(best)[2]::INT AS n_rides FROM steps GROUP BY station_code
