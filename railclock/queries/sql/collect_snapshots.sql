-- uses: judged_downloads
SELECT
    file_name, train_id, stamp AS collected_at,
    CASE WHEN json_type(r, 'instance') = 'VARCHAR' THEN r ->> 'instance' END AS instance,
    CASE WHEN json_type(r, 'from') = 'VARCHAR' THEN r ->> 'from' END AS from_loc,
    CASE WHEN json_type(r, 'to') = 'VARCHAR' THEN r ->> 'to' END AS to_loc,
    try_cast(json_extract(r, 'lat')::VARCHAR AS DOUBLE) AS lat,
    try_cast(json_extract(r, 'lng')::VARCHAR AS DOUBLE) AS lng,
    CASE WHEN json_type(r, 'times') = 'ARRAY' THEN json_array_length(r, 'times')::INT END AS n_entries
FROM (
    SELECT file_name, stamp, m.key AS train_id, arg_max(m.value, m.id) AS r
    FROM judged_downloads, json_each(document) m WHERE reason IS NULL GROUP BY ALL
)
