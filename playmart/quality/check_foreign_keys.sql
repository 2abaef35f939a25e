SELECT 'songplays' AS table_name, 'foreign_key' AS check_name, 'user_id' AS column_name,
       count(user_id) AS violations, count(DISTINCT user_id) AS missing_keys
FROM facts WHERE user_id NOT IN (SELECT id FROM users)
UNION ALL
SELECT 'songplays', 'foreign_key', 'song_id', count(song_id), count(DISTINCT song_id)
FROM facts WHERE song_id NOT IN (SELECT id FROM songs)
UNION ALL
SELECT 'songplays', 'foreign_key', 'artist_id', count(artist_id), count(DISTINCT artist_id)
FROM facts WHERE artist_id NOT IN (SELECT id FROM artists)
UNION ALL
SELECT 'songs', 'foreign_key', 'artist_id', count(artist_id), count(DISTINCT artist_id)
FROM songs WHERE artist_id NOT IN (SELECT id FROM artists)
