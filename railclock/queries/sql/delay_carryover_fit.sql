-- uses: stop_delay_series
SELECT
    train_id, count(*) AS n_points, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
    CASE WHEN count(DISTINCT y) > 1 THEN corr(x, y) ** 2 END AS r_squared
FROM (SELECT train_id, previous_delay_minutes AS x, delay_minutes AS y FROM stop_delay_series)
WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY train_id
HAVING count(*) >= 10 AND count(DISTINCT x) > 1
