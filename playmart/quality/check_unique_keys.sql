WITH repeats AS (
    SELECT 'songs' AS table_name, count(*) AS n FROM songs GROUP BY id
    UNION ALL SELECT 'artists', count(*) FROM artists GROUP BY id
    UNION ALL SELECT 'users', count(*) FROM users GROUP BY id
    UNION ALL SELECT unnest(['songs', 'artists', 'users', 'songplays', 'time']), 1
)
SELECT table_name, 'unique' AS check_name, CASE table_name WHEN 'time' THEN 'start_time' ELSE 'id' END AS column_name,
       count(*) FILTER (n > 1) AS violations, sum(n - 1)::BIGINT AS surplus_rows
FROM repeats GROUP BY table_name
