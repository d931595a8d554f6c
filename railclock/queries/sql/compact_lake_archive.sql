-- uses: archive_lake_files
SELECT
    file_path,
    CASE WHEN strftime(minute, '%Y-%m-%d_%H_%M') = stamp THEN minute::DATE END AS stamp_date,
    strlen(body) AS n_bytes,
    sha256(body) AS content_sha256
FROM (
    SELECT
        archived.file_path,
        body,
        regexp_extract(archived.file_path, '(.{16})\.json$', 1) AS stamp,
        try_strptime(stamp, '%Y-%m-%d_%H_%M') AS minute
    FROM archive_lake_files AS archived JOIN lake_files ON source_path = lake_files.file_path
)
WHERE starts_with(file_path, 'processed/') AND ends_with(file_path, '.json')
