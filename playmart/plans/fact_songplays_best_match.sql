WITH nearest AS (
    SELECT p.song, p.length, c.song_id, c.artist_id, abs(c.duration - p.length)::DECIMAL(18, 5) AS difference
    FROM (SELECT DISTINCT song, length FROM plays) p
    JOIN song_catalog c ON c.title = p.song AND abs(c.duration - p.length) <= 2
    WHERE c.song_id IS NOT NULL AND c.artist_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY p.song, p.length ORDER BY difference, c.song_id, c.artist_id) = 1
)
SELECT at_time AS start_time, user_id, level, song_id, artist_id, session_id, location, user_agent, difference
FROM plays LEFT JOIN nearest USING (song, length)
WHERE admitted
