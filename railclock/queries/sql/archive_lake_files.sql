SELECT
    CASE WHEN moves THEN 'processed/' || string_split(path, '/')[-1] ELSE path END AS file_path,
    last(path ORDER BY moves, path) AS source_path,
    count(*) FILTER (moves) AS n_moved,
    last(strlen(body) ORDER BY moves, path) AS n_bytes
FROM (
    SELECT file_path AS path, body, starts_with(file_path, 'datafiles') AND ends_with(file_path, '.json') AS moves
    FROM lake_files
)
WHERE NOT ends_with(path, '/')
GROUP BY 1
