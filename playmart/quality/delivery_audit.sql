WITH first_seen AS (
    SELECT file_day, count(*) AS n
    FROM (SELECT * EXCLUDE (file_day), min(file_day) AS file_day FROM listen_log GROUP BY ALL)
    GROUP BY file_day
)
SELECT file_day, count(*) AS row_count, count(*) - count(ts) AS undated, count(*) FILTER (file_day > day) AS late,
       max(file_day - day)::INT AS max_delay, coalesce(max(n), 0) AS new_events,
       count(*) - coalesce(max(n), 0) AS repeats
FROM log LEFT JOIN first_seen USING (file_day)
GROUP BY file_day
