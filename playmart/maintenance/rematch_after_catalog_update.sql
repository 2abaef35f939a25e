WITH arrived AS (
    SELECT title, trunc(duration) AS duration, song_id, artist_id FROM catalog_updates
    WHERE song_id IS NOT NULL AND title IS NOT NULL AND artist_id IS NOT NULL AND year IS NOT NULL
      AND duration IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY title, trunc(duration) ORDER BY song_id, artist_id) = 1
)
SELECT a.song_id, a.artist_id, count(*) AS recovered_plays, count(DISTINCT user_id) AS listeners,
       min(start_time) AS first_play
FROM facts f JOIN arrived a ON a.title = f.song AND a.duration = f.seconds
WHERE f.song_id IS NULL
GROUP BY a.song_id, a.artist_id
