-- Each JSON file of the lake with its records; these are null if the file is corrupt.
SELECT
    file_path, timezone('UTC', modified_at) AS modified_at,
    regexp_full_match(file_path, 'datafiles/[^/]*\.json') AS is_landed,
    CASE WHEN len([r FOR r IN items IF json_type(r) IS DISTINCT FROM 'OBJECT']) = 0 THEN items END AS records
FROM (
    SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'ARRAY'
        THEN json_extract(body, '$[*]') END END AS items
    FROM lake_files WHERE ends_with(file_path, '.json')
)
