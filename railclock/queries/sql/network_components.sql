-- uses: number_run_stops, rides
WITH RECURSIVE links AS (
    SELECT source, target FROM rides UNION SELECT target, source FROM rides
), reach AS (
    SELECT DISTINCT station_code, station_code AS other FROM number_run_stops
    UNION
    SELECT target, other FROM reach JOIN links ON source = station_code WHERE other < target
)
SELECT station_code, min(other) AS component_code, count(*) OVER (PARTITION BY min(other)) AS n_stations
FROM reach
GROUP BY station_code
