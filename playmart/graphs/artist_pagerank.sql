WITH RECURSIVE steps AS (
    SELECT artist, lead(artist) OVER (PARTITION BY user_id, session_id ORDER BY ts, artist) AS target
    FROM (SELECT DISTINCT user_id, session_id, ts, artist FROM plays) WHERE COLUMNS(*) IS NOT NULL
), nodes AS (
    SELECT artist, count(*) FILTER (artist <> target) AS outflow, count(*) OVER () AS n FROM steps GROUP BY artist
), edges AS (
    SELECT artist, target, count(*) AS weight FROM steps WHERE artist <> target GROUP BY ALL
), scores AS (
    SELECT 0 AS iteration, artist, outflow, n, 1 / n AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, artist, outflow, n,
           0.15 / n + 0.85 * (coalesce(received, 0) + coalesce(sum(score) FILTER (outflow = 0) OVER (), 0) / n)
    FROM scores
    LEFT JOIN (
        SELECT target AS artist, sum(score * weight / outflow) AS received FROM scores JOIN edges USING (artist)
        GROUP BY target
    ) USING (artist)
    WHERE iteration < 20
)
SELECT artist, score FROM scores WHERE iteration = 20
