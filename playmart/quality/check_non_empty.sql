SELECT table_name, 'non_empty' AS check_name, NULL::VARCHAR AS column_name, (row_count = 0)::BIGINT AS violations
FROM (
    SELECT 'time' AS table_name, count(*) AS row_count FROM instants
    UNION ALL SELECT 'artists', count(*) FROM artists
    UNION ALL SELECT 'songs', count(*) FROM songs
    UNION ALL SELECT 'users', count(*) FROM users
    UNION ALL SELECT 'songplays', count(*) FROM facts
)
