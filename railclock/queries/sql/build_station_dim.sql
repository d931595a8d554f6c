-- uses: usable_entries
SELECT *, code IS NOT NULL
    AND row_number() OVER (PARTITION BY code ORDER BY last_collected_at DESC, station DESC NULLS LAST) = 1 AS is_current
FROM (SELECT station_code AS code, station, max(collected_at) AS last_collected_at FROM usable_entries GROUP BY ALL)
