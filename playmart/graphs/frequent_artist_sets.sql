WITH heard AS (
    SELECT * FROM (SELECT DISTINCT user_id, session_id, artist FROM plays) WHERE COLUMNS(*) IS NOT NULL
), twos AS (
    SELECT user_id, session_id, a.artist AS artist_1, b.artist AS artist_2
    FROM heard a JOIN heard b USING (user_id, session_id) WHERE a.artist < b.artist
    QUALIFY count(*) OVER (PARTITION BY artist_1, artist_2) >= 20
), threes AS (
    SELECT twos.*, artist AS artist_3 FROM twos JOIN heard USING (user_id, session_id) WHERE artist_2 < artist
    QUALIFY count(*) OVER (PARTITION BY artist_1, artist_2, artist_3) >= 20
), fours AS (
    SELECT threes.*, artist AS artist_4 FROM threes JOIN heard USING (user_id, session_id) WHERE artist_3 < artist
)
SELECT artist_1, artist_2, artist_3, artist_4, size, count(*) AS sessions
FROM (SELECT *, 4 AS size FROM fours UNION ALL BY NAME SELECT *, 3 AS size
    FROM threes UNION ALL BY NAME SELECT *, 2 AS size FROM twos)
GROUP BY ALL HAVING count(*) >= 20
