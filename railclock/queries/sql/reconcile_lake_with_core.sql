-- uses: weekly_snapshots
WITH offered AS (
    SELECT file_path, record_position, accepted,
        row_number() OVER (PARTITION BY train_id, collected_at ORDER BY week, file_path, record_position) AS turn
    FROM weekly_snapshots
), outcomes AS (
    SELECT file_path, CASE
        WHEN turn > 1 THEN 'repeated' WHEN accepted THEN 'accepted' WHEN turn = 1 THEN 'late'
        WHEN strftime(try_strptime(collected_at, '%Y-%m-%d_%H_%M'), '%Y-%m-%d_%H_%M') = collected_at
            AND strftime(try_cast(instance AS DATE), '%Y-%m-%d') = instance THEN 'empty'
        ELSE 'unusable' END AS outcome
    FROM landed_snapshots LEFT JOIN offered USING (file_path, record_position)
)
SELECT
    file_path,
    CASE WHEN is_landed IS NOT true THEN 'ignored' WHEN records IS NULL THEN 'corrupt' ELSE 'loaded' END AS file_status,
    CASE WHEN is_landed THEN d.modified_at::DATE + (7 - dayofweek(d.modified_at))::INT END AS cycle_date,
    count(outcome) AS n_records, count(*) FILTER (outcome = 'unusable') AS n_unusable,
    count(*) FILTER (outcome = 'empty') AS n_empty, count(*) FILTER (outcome = 'repeated') AS n_repeated,
    count(*) FILTER (outcome = 'late') AS n_late, count(*) FILTER (outcome = 'accepted') AS n_accepted,
    count(*) FILTER (outcome = 'accepted') AS n_in_core
FROM lake_files LEFT JOIN lake_documents d USING (file_path) LEFT JOIN outcomes USING (file_path)
WHERE NOT ends_with(file_path, '/')
GROUP BY 1, 2, 3
