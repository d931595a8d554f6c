-- uses: lake_documents
WITH records AS (
    SELECT file_path, modified_at, '' AS prefix, unnest(records) AS object FROM lake_documents WHERE is_landed
), entries AS (
    SELECT file_path, modified_at, 'times.' AS prefix, unnest(json_extract(object, '$.times[*]')) AS object FROM records
), objects AS (
    FROM records
    UNION ALL FROM entries
    UNION ALL SELECT file_path, modified_at, 'times.arrival.', json_extract(object, '$.arrival') FROM entries
    UNION ALL SELECT file_path, modified_at, 'times.departure.', json_extract(object, '$.departure') FROM entries
), members AS (
    SELECT file_path, modified_at, prefix || unnest(json_keys(object)) AS field_path,
        unnest(json_type(object, '$.*')) AS kind
    FROM objects WHERE json_type(object) = 'OBJECT'
), typed AS (
    SELECT *,
        CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN 'number' ELSE lower(kind) END AS found,
        CASE
            WHEN field_path IN ('train_id', 'collected_at', 'instance', 'from', 'to') THEN 'string'
            WHEN field_path IN ('times.station', 'times.code', 'times.eta', 'times.diff') THEN 'string'
            WHEN regexp_full_match(field_path, 'times(\.arrival|\.departure)?\.(estimated|scheduled)') THEN 'string'
            WHEN field_path IN ('lat', 'lng', 'speed', 'direction', 'times.diffMin') THEN 'number'
            WHEN field_path IN ('departed', 'arrived') THEN 'boolean'
            WHEN field_path IN ('times.arrival', 'times.departure') THEN 'object'
            WHEN field_path = 'times' THEN 'array'
        END AS declared
    FROM members
)
SELECT
    field_path, found AS json_type, count(*) AS n_values, count(DISTINCT file_path) AS n_files,
    min(modified_at) AS first_modified_at,
    CASE WHEN declared IS NULL THEN 'unknown' WHEN found IN ('null', declared) THEN 'ok' ELSE 'mistyped' END AS verdict
FROM typed
GROUP BY field_path, found, declared
