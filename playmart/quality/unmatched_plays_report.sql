SELECT song, seconds, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       CASE WHEN song IS NULL OR seconds IS NULL THEN 'missing_field'
            WHEN song IN (SELECT title FROM songs) THEN 'other_duration'
            ELSE 'unknown_title' END AS reason
FROM plays p
WHERE NOT EXISTS (SELECT 1 FROM songs s WHERE s.title = p.song AND s.duration = p.seconds)
GROUP BY song, seconds
