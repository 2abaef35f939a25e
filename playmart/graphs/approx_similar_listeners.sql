WITH heard AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS tracks
    FROM (SELECT DISTINCT user_id, artist, song FROM plays) WHERE COLUMNS(*) IS NOT NULL
    QUALIFY tracks >= 10
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared,
       count(*) / (a.tracks + b.tracks - count(*)) AS similarity
FROM heard a JOIN heard b USING (artist, song)
WHERE a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.tracks, b.tracks
HAVING similarity >= 0.5
