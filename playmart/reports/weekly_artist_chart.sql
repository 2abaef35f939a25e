WITH ranks AS (
    SELECT *, (row_number() OVER (PARTITION BY week ORDER BY listeners DESC, plays DESC, artist))::INT AS rank
    FROM (
        SELECT date_trunc('week', day)::DATE AS week, artist, count(DISTINCT user_id) AS listeners, count(*) AS plays
        FROM plays WHERE artist IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
    )
)
SELECT r.week, r.rank, r.artist, r.listeners, r.plays, p.rank AS previous_rank,
       (count(*) OVER (PARTITION BY r.artist ORDER BY r.week))::INT AS weeks_on_chart
FROM ranks r LEFT JOIN ranks p ON p.artist = r.artist AND p.week = r.week - 7
WHERE r.rank <= 20
