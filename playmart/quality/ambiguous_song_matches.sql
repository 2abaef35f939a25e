SELECT song, seconds, records, songs, artists, count(*) AS plays, count(*) * (records - 1) AS surplus_facts
FROM plays
JOIN (
    SELECT title, duration, count(*) AS records, count(DISTINCT id) AS songs, count(DISTINCT artist_id) AS artists
    FROM songs GROUP BY title, duration
) ON title = song AND duration = seconds
WHERE admitted AND records > 1
GROUP BY song, seconds, records, songs, artists
