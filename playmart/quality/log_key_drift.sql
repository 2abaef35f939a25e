SELECT json_key,
       CASE json_type(record, '/' || json_key)
           WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
           WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
       count(*) AS lines, count(DISTINCT file_path) AS files, min(file_path) AS first_file,
       '$[''' || json_key || ''']' IN (SELECT json_path FROM log_paths) AS mapped
FROM (SELECT file_path, record, unnest(list_distinct(json_keys(record))) AS json_key FROM raw_objects WHERE table_name = 'stg_events')
GROUP BY 1, 2
