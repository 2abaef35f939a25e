WITH steps AS (
    SELECT artist, song, lead(artist) OVER in_session AS next_artist, lead(song) OVER in_session AS next_song
    FROM (SELECT DISTINCT user_id, session_id, ts, artist, song FROM plays)
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW in_session AS (PARTITION BY user_id, session_id ORDER BY ts, artist, song)
)
SELECT artist, song, (row_number() OVER (PARTITION BY artist, song ORDER BY count(*) DESC, next_artist,
       next_song))::INT AS rank,
       next_artist, next_song, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY artist, song) AS probability
FROM steps WHERE artist <> next_artist OR song <> next_song
GROUP BY artist, song, next_artist, next_song
QUALIFY rank <= 3
