WITH given AS (
    SELECT * FROM (SELECT DISTINCT user_id, session_id, ts, page FROM log WHERE page IN ('Like', 'Dislike'))
    WHERE COLUMNS(*) IS NOT NULL
), credited AS (
    SELECT g.user_id, g.page, p.artist, p.song
    FROM given g
    LEFT JOIN (SELECT * FROM plays WHERE artist IS NOT NULL AND song IS NOT NULL) p
        ON p.user_id = g.user_id AND p.session_id = g.session_id AND p.ts <= g.ts
    QUALIFY row_number() OVER (PARTITION BY g.user_id, g.session_id, g.ts, g.page ORDER BY p.ts DESC, p.artist,
        p.song) = 1
)
SELECT artist, song, count(*) FILTER (page = 'Like') AS likes, count(*) FILTER (page = 'Dislike') AS dislikes,
       count(DISTINCT user_id) AS raters
FROM credited GROUP BY artist, song
