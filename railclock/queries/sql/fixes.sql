-- The distinct records with a possible position.
-- uses: distinct_records
SELECT * FROM distinct_records
WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 AND NOT (lat = 0 AND lng = 0)
