-- uses: fixes
SELECT
    train_id, train_instance_date, count(*) AS n_fixes, coalesce(sum(2 * 6371 * asin(sqrt(h))), 0) AS distance_km,
    date_diff('minute', min(collected_at), max(collected_at)) AS tracked_minutes,
    distance_km / nullif(tracked_minutes / 60, 0) AS mean_speed_kmh,
    max(speed) FILTER (speed BETWEEN 0 AND 400) AS max_reported_speed
FROM (
    SELECT *, sin(radians(lat - lag(lat) OVER w) / 2) ** 2
        + cos(radians(lat)) * cos(radians(lag(lat) OVER w)) * sin(radians(lng - lag(lng) OVER w) / 2) ** 2 AS h
    FROM fixes WINDOW w AS (PARTITION BY train_id, train_instance_date ORDER BY collected_at)
)
GROUP BY 1, 2
