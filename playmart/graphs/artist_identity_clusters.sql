WITH RECURSIVE names AS (
    SELECT DISTINCT artist_id, nullif(lower(trim(artist_name, ' ')), '') AS name FROM song_catalog
    WHERE artist_id IS NOT NULL
), reach AS (
    SELECT artist_id, artist_id AS reached FROM names
    UNION
    SELECT r.artist_id, b.artist_id FROM reach r JOIN names a ON a.artist_id = r.reached JOIN names b ON b.name = a.name
)
SELECT artist_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY artist_id
