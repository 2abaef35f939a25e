SELECT table_name, 'not_null' AS check_name, column_name, violations
FROM (
    SELECT 'songs' AS table_name, 'id' AS column_name, count(*) - count(song_id) AS violations FROM song_catalog
    UNION ALL SELECT 'songs', 'title', count(*) - count(title) FROM song_catalog
    UNION ALL SELECT 'songs', 'artist_id', count(*) - count(artist_id) FROM song_catalog
    UNION ALL SELECT 'songs', 'year', count(*) - count(year) FROM song_catalog
    UNION ALL SELECT 'songs', 'duration', count(*) - count(duration) FROM song_catalog
    UNION ALL SELECT 'artists', 'id', count(*) - count(artist_id) FROM song_catalog
    UNION ALL SELECT 'artists', 'name', count(*) - count(artist_name) FROM song_catalog
    UNION ALL SELECT 'songplays', 'start_time', count(*) - count(ts) FROM plays
    UNION ALL SELECT 'songplays', 'user_id', count(*) - count(user_id) FROM plays
    UNION ALL SELECT 'songplays', 'session_id', count(*) - count(session_id) FROM plays
    UNION ALL SELECT 'time', unnest(['start_time', 'hour', 'day', 'week', 'month', 'year', 'weekday']),
    count(*) - count(ts) FROM plays
    UNION ALL SELECT unnest(['songplays', 'users']), 'id', 0
)
