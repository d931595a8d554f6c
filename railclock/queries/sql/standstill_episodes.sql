-- uses: fixes
WITH marked AS (
    SELECT *, coalesce(
        speed BETWEEN 0 AND 1 AND lag(speed) OVER w BETWEEN 0 AND 1
            AND collected_at <= lag(collected_at) OVER w + INTERVAL 10 MINUTE,
        false
    ) AS continues
    FROM fixes WINDOW w AS (PARTITION BY train_id, train_instance_date ORDER BY collected_at)
), episodes AS (
    SELECT *, sum((NOT continues)::INT) OVER (PARTITION BY train_id, train_instance_date ORDER BY collected_at)
        AS episode
    FROM marked
)
SELECT
    train_id, train_instance_date, min(collected_at) AS started_at, max(collected_at) AS ended_at, count(*) AS n_fixes,
    first(lat ORDER BY collected_at) AS latitude, first(lng ORDER BY collected_at) AS longitude,
    first(next_entry.code ORDER BY collected_at) AS next_code
FROM episodes
GROUP BY train_id, train_instance_date, episode
HAVING count(*) >= 2
