SELECT 'time' AS table_name, count(*) AS row_count, count(*) AS key_count FROM instants
UNION ALL SELECT 'artists', count(*), count(DISTINCT id) FROM artists
UNION ALL SELECT 'songs', count(*), count(DISTINCT id) FROM songs
UNION ALL SELECT 'users', count(*), count(DISTINCT id) FROM users
UNION ALL SELECT 'songplays', count(*), count(*) FROM facts
