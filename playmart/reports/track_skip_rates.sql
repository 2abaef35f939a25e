WITH heard AS (
    SELECT artist, song, length, lead(ts) OVER (PARTITION BY user_id, session_id ORDER BY ts, artist, song,
           length) - ts AS gap
    FROM (SELECT DISTINCT user_id, session_id, ts, artist, song, length FROM plays)
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT artist, song, count(*) AS judged, count(*) FILTER (2 * gap < length) AS skipped, skipped / judged AS skip_rate
FROM heard WHERE gap IS NOT NULL GROUP BY artist, song
