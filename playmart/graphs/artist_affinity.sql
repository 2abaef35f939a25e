WITH heard AS (
    SELECT *, count(*) OVER (PARTITION BY artist) AS sessions
    FROM (SELECT DISTINCT user_id, session_id, artist FROM plays) WHERE COLUMNS(*) IS NOT NULL
), pairs AS (
    SELECT a.artist, b.artist AS other_artist, count(*) AS shared,
           count(*) / (a.sessions + b.sessions - count(*)) AS similarity
    FROM heard a JOIN heard b USING (user_id, session_id)
    WHERE a.artist <> b.artist
    GROUP BY a.artist, b.artist, a.sessions, b.sessions
    HAVING count(*) >= 3
)
SELECT artist, (row_number() OVER (PARTITION BY artist ORDER BY similarity DESC, shared DESC,
       other_artist))::INT AS rank,
       other_artist, shared, similarity
FROM pairs QUALIFY rank <= 5
