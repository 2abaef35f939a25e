SELECT *, count(*) OVER (PARTITION BY id) AS variants
FROM (
    SELECT DISTINCT artist_id AS id, artist_name AS name, artist_location AS location,
           artist_latitude AS latitude, artist_longitude AS longitude
    FROM song_catalog WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY name, location NULLS LAST, latitude NULLS LAST,
    longitude NULLS LAST) = 1
