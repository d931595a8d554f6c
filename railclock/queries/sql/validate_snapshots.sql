-- uses: typed_records
SELECT train_id, stamp AS collected_at, problem, n_copies, timezone('UTC', landed_at) AS landed_at
FROM (
    SELECT train_id, stamp, n_copies, landed_at, unnest([
        CASE WHEN collected_at IS NULL THEN 'bad_stamp' END,
        CASE WHEN train_instance_date IS NULL THEN 'bad_date' END,
        CASE WHEN times IS NULL OR len(times) = 0 THEN 'no_stops' END,
        CASE WHEN len(codes) < len(times) THEN 'null_code' END,
        CASE WHEN list_unique(codes) < len(codes) THEN 'repeated_code' END,
        CASE WHEN len(bad_times) > 0 THEN 'bad_time' END,
        CASE WHEN (lat IS NULL) <> (lng IS NULL) OR abs(lat) > 90 OR abs(lng) > 180 OR (lat = 0 AND lng = 0)
            THEN 'bad_position' END,
        CASE WHEN n_copies > 1 THEN 'copied' END
    ]) AS problem
    FROM (
        SELECT DISTINCT ON (train_id, stamp) *,
            count(*) OVER (PARTITION BY train_id, stamp) AS n_copies,
            [e.code FOR e IN times IF e.code IS NOT NULL] AS codes,
            list_filter(
                flatten([[e.arrival.estimated, e.arrival.scheduled, e.departure.estimated, e.departure.scheduled]
                    FOR e IN times]),
                lambda t: t IS NOT NULL AND (try_cast(t AS TIMESTAMPTZ) IS NULL
                    OR NOT regexp_full_match(t, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:[0-5]\d)'))
            ) AS bad_times
        FROM typed_records
    )
)
WHERE problem IS NOT NULL
