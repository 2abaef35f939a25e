WITH positions AS (
    SELECT artist_id, (floor(artist_latitude / 10) * 10)::INT AS cell_latitude,
           (floor(artist_longitude / 10) * 10)::INT AS cell_longitude
    FROM song_catalog
    WHERE abs(artist_latitude) <= 90 AND abs(artist_longitude) <= 180
      AND (artist_latitude <> 0 OR artist_longitude <> 0)
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY artist_latitude, artist_longitude) = 1
)
SELECT cell_latitude, cell_longitude, count(*) AS plays, count(DISTINCT artist_id) AS artists,
       count(DISTINCT user_id) AS listeners
FROM facts LEFT JOIN positions USING (artist_id)
WHERE song_id IS NOT NULL
GROUP BY cell_latitude, cell_longitude
