SELECT * EXCLUDE (file_day), min(file_day) AS file_day, count(*) AS copies FROM listen_log GROUP BY ALL
