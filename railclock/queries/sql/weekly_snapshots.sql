-- The usable landed records with entries, and whether their cycle accepts them.
-- uses: landed_snapshots
SELECT *, collected_at > coalesce(
    max(collected_at) OVER (ORDER BY week RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), ''
) AS accepted
FROM (SELECT *, (modified_at::DATE - DATE '1899-12-31') // 7 AS week FROM landed_snapshots)
WHERE len(times) > 0
    AND strftime(try_strptime(collected_at, '%Y-%m-%d_%H_%M'), '%Y-%m-%d_%H_%M') = collected_at
    AND strftime(try_cast(instance AS DATE), '%Y-%m-%d') = instance
