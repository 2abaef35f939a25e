WITH declared (table_name, column_name, width, source) AS (VALUES
    ('songplays', 'level', 255, 'level'), ('songplays', 'location', 255, 'location'),
    ('users', 'first_name', 255, 'first_name'), ('users', 'last_name', 255, 'last_name'),
    ('users', 'gender', 1, 'gender'), ('users', 'level', 20, 'level'),
    ('songplays', 'song_id', 255, 'song_id'), ('songplays', 'artist_id', 255, 'artist_id'),
    ('songs', 'id', 255, 'song_id'), ('songs', 'title', 1024, 'title'),
    ('artists', 'id', 255, 'artist_id'), ('artists', 'name', 1024, 'artist_name'),
    ('artists', 'location', 512, 'artist_location')
), staged AS (
    SELECT source, value FROM plays UNPIVOT (value FOR source IN (level, location, first_name, last_name, gender))
    UNION ALL
    SELECT source, value FROM song_catalog UNPIVOT (value FOR source IN (song_id, artist_id, title, artist_name,
           artist_location))
)
SELECT table_name, 'width' AS check_name, column_name, count(*) FILTER (length(value) > width) AS violations,
       width, max(length(value))::INT AS longest
FROM declared LEFT JOIN staged USING (source)
GROUP BY table_name, column_name, width
