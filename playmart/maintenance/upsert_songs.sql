WITH stored AS (
    SELECT id, struct_pack(title, artist_id, year, duration) AS song FROM songs
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY title, artist_id, year, duration) = 1
), sent AS (
    SELECT song_id AS id, struct_pack(title, artist_id, year, duration := trunc(duration)::DECIMAL(18, 0)) AS song
    FROM catalog_updates
    WHERE song_id IS NOT NULL AND title IS NOT NULL AND artist_id IS NOT NULL AND year IS NOT NULL
      AND duration IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY sent_at DESC, title, artist_id, year, trunc(duration)) = 1
)
SELECT id, unnest(coalesce(sent.song, stored.song)),
       CASE WHEN stored.song IS NULL THEN 'inserted' WHEN sent.song IS NULL THEN 'untouched'
            WHEN sent.song = stored.song THEN 'unchanged' ELSE 'updated' END AS action
FROM stored FULL JOIN sent USING (id)
