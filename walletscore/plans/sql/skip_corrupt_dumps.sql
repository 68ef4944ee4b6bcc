-- Dump files whose text is not one JSON object.
SELECT file_name, CASE WHEN NOT json_valid(body) THEN 'not_json' ELSE 'not_object' END AS reason
FROM dump_files
WHERE suffix(file_name, '.json') AND NOT (coalesce(CASE WHEN json_valid(body) THEN json_type(CAST(body AS JSON)) END = 'OBJECT', false))
