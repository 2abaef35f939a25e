SELECT start_time, hour(start_time)::SMALLINT AS hour, dayofweek(start_time)::SMALLINT AS weekday, user_id, level,
       song_id, title, artist_id, (SELECT min(name) FROM artists WHERE id = f.artist_id) AS artist_name,
       (SELECT min(gender) FROM users WHERE id = f.user_id) AS gender
FROM facts f
