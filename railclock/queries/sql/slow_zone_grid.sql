-- uses: fixes
SELECT
    floor(lat * 16)::INT AS cell_y, floor(lng * 16)::INT AS cell_x, count(*) AS n_fixes,
    count(DISTINCT (train_id, train_instance_date)) AS n_runs, avg(speed) AS mean_speed,
    avg((speed < 20)::INT) AS slow_share
FROM fixes
WHERE speed BETWEEN 0 AND 400
GROUP BY ALL
