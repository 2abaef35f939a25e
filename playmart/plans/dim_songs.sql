SELECT id, title, artist_id, year, duration FROM songs
