-- The records of all JSON files. Text fields of entries are taken without a check of their JSON type.
-- uses: lake_documents
SELECT
    file_path, modified_at, is_landed, record_position::INT AS record_position,
    CASE WHEN json_type(r, 'train_id') = 'VARCHAR' THEN r ->> 'train_id' END AS train_id,
    CASE WHEN json_type(r, 'collected_at') = 'VARCHAR' THEN r ->> 'collected_at' END AS collected_at,
    CASE WHEN json_type(r, 'instance') = 'VARCHAR' THEN r ->> 'instance' END AS instance,
    CASE WHEN json_type(r, 'from') = 'VARCHAR' THEN r ->> 'from' END AS from_loc,
    CASE WHEN json_type(r, 'to') = 'VARCHAR' THEN r ->> 'to' END AS to_loc,
    CASE WHEN json_type(r, 'departed') = 'BOOLEAN' THEN (r ->> 'departed')::BOOLEAN END AS departed,
    CASE WHEN json_type(r, 'arrived') = 'BOOLEAN' THEN (r ->> 'arrived')::BOOLEAN END AS arrived,
    try_cast(json_extract(r, 'lat')::VARCHAR AS DOUBLE) AS lat,
    try_cast(json_extract(r, 'lng')::VARCHAR AS DOUBLE) AS lng,
    try_cast(json_extract(r, 'speed')::VARCHAR AS DOUBLE) AS speed,
    try_cast(json_extract(r, 'direction')::VARCHAR AS DOUBLE) AS direction,
    json_transform(json_extract(r, 'times'), '[{
        "station": "VARCHAR", "code": "VARCHAR", "estimated": "VARCHAR", "scheduled": "VARCHAR", "eta": "VARCHAR",
        "diff": "VARCHAR", "diff_min": "BIGINT",
        "departure": {"estimated": "VARCHAR", "scheduled": "VARCHAR"},
        "arrival": {"estimated": "VARCHAR", "scheduled": "VARCHAR"}
    }]') AS times
FROM (
    SELECT * EXCLUDE (records), unnest(records) AS r, generate_subscripts(records, 1) AS record_position
    FROM lake_documents
)
