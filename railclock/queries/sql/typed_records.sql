-- Every snapshot with its collection time, its service date and its first entry that is not reached.
-- uses: snapshots
SELECT
    * EXCLUDE (collected_at),
    s.collected_at AS stamp,
    CASE WHEN regexp_full_match(s.collected_at, '\d{4}-\d\d-\d\d_\d\d_\d\d')
        THEN try_strptime(s.collected_at, '%Y-%m-%d_%H_%M') END AS collected_at,
    CASE WHEN regexp_full_match(instance, '\d{4}-\d\d-\d\d') THEN try_cast(instance AS DATE) END AS train_instance_date,
    list_filter(times, lambda e: e.eta IS DISTINCT FROM 'ARR')[1] AS next_entry
FROM snapshots s
