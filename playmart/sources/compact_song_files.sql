SELECT CASE WHEN contains(file_path, '/') THEN regexp_replace(file_path, '/[^/]*$', '') ELSE '' END AS folder,
       count(*) AS files, count(*) FILTER (body = '') AS empty_files, sum(strlen(body))::BIGINT AS body_bytes,
       count(DISTINCT body) AS distinct_bodies
FROM song_files GROUP BY folder
