SELECT (row_number() OVER (ORDER BY count(*) DESC, song_id))::INT AS rank, song_id,
       (SELECT min(title) FROM songs WHERE id = song_id) AS title, count(*) AS plays
FROM facts WHERE song_id IS NOT NULL GROUP BY song_id QUALIFY rank <= 10
