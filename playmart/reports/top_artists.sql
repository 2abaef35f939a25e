SELECT (row_number() OVER (ORDER BY count(*) DESC, artist_id))::INT AS rank, artist_id,
       (SELECT min(name) FROM artists WHERE id = artist_id) AS name, count(*) AS plays
FROM facts WHERE artist_id IS NOT NULL GROUP BY artist_id QUALIFY rank <= 10
