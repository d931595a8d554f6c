-- Each download with its stamp, and the reason against it if there is one.
SELECT *, CASE
    WHEN strftime(try_strptime(stamp, '%Y-%m-%d_%H_%M'), '%Y-%m-%d_%H_%M') IS DISTINCT FROM stamp THEN 'bad_stamp'
    WHEN list_contains(string_split(file_name, '/'), '..') THEN 'unsafe_name'
    WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'not_a_json_object'
    WHEN EXISTS (SELECT key FROM json_each(document) GROUP BY key HAVING arg_max(type, id) <> 'OBJECT')
        THEN 'record_not_an_object'
END AS reason
FROM (
    SELECT file_name, regexp_extract(file_name, '(.{16})\.json$', 1) AS stamp, try_cast(body AS JSON) AS document
    FROM feed_documents
)
